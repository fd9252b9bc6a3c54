"""Regression-tree ensembles for many short series at once.

A country's model sees one row per observed year, so a single fit is tens of rows, and
growing its trees one node at a time would spend all its time between the array operations.
Here a tree is grown for a whole batch of series together: every node of one depth, in every
series, is a row of the same arrays, and one pass finds all their splits.  No series reaches
another's numbers, so a forecast doesn't depend on the batch that it was made in.

* ``boosted_predictions``: gradient boosting on squared loss (Friedman, 2001) with the
  second-order leaf weights and L2 leaf penalty of Chen and Guestrin (2016); the start value is
  the label mean, and rows and columns are sampled once per tree.
* ``forest_predictions``: bootstrap-aggregated regression trees (Breiman, 2001) that consider
  every feature at each split, with a minimum number of distinct rows per leaf.

Both fit, predict and forget: trees are added to the predictions as they are grown.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

# Rows x features of the trees grown in one pass; bounds the memory of a batch.
CELLS_AT_ONCE = 400_000


@dataclass
class Series:
    """Training rows ``X`` with labels ``y``, and the rows ``ahead`` to predict."""

    X: np.ndarray
    y: np.ndarray
    ahead: np.ndarray


@dataclass(frozen=True)
class Growth:
    """When a node splits, and what a leaf is worth."""

    max_depth: int
    l2: float = 0.0
    min_rows: int = 1


class _Batch:
    """The rows of all series in one array, padded to the longest.

    Row ``n`` of each series is a dummy that stands for "no row"; the rows to predict follow it.
    ``order`` lists each series' training rows by each feature.
    """

    def __init__(self, batch: Sequence[Series]):
        self.sizes = np.array([len(s.y) for s in batch])
        self.n = n = int(self.sizes.max())
        ahead = max(len(s.ahead) for s in batch)
        self.rows = np.zeros((len(batch), n + 1 + ahead, batch[0].X.shape[1]))
        self.y = np.zeros((len(batch), n + 1))
        self.order = np.full((len(batch), self.rows.shape[2], n), n)
        for i, s in enumerate(batch):
            m = len(s.y)
            self.rows[i, :m], self.rows[i, n + 1 : n + 1 + len(s.ahead)], self.y[i, :m] = s.X, s.ahead, s.y
            self.order[i, :, :m] = s.X.argsort(axis=0, kind="stable").T

    def split(self, predicted: np.ndarray, batch: Sequence[Series]) -> list[np.ndarray]:
        """The predictions of each series for its rows ahead."""
        return [p[self.n + 1 : self.n + 1 + len(s.ahead)] for p, s in zip(predicted, batch)]


def _chosen(order: np.ndarray, keep: np.ndarray, none: int) -> np.ndarray:
    """The kept entries of each list, moved to its front; every list of a node keeps as many."""
    counts = keep[:, 0].sum(axis=1)
    out = np.full((*order.shape[:2], int(counts.max(initial=0))), none)
    out[np.broadcast_to(np.arange(out.shape[2]) < counts[:, None, None], out.shape)] = order[keep]
    return out


def _tree_values(
    batch: _Batch, series: np.ndarray, columns: np.ndarray, sums: np.ndarray, weights: np.ndarray, grow: Growth, min_gain: np.ndarray
) -> np.ndarray:
    """Grows one tree per entry of ``series`` and returns its value for every row of that series.

    ``sums`` and ``weights`` are per training row (weight 0: not in the sample); ``columns`` are the
    features a tree may use.  A node's gain is ``S_L^2/(W_L+l2) + S_R^2/(W_R+l2) - S^2/(W+l2)``, and a
    leaf is worth ``S/(W+l2)``.
    """
    trees, none = np.arange(len(series)), batch.n
    places = 2 ** (grow.max_depth + 1) - 1
    feature, threshold, value = np.full((len(series), places), -1), np.zeros((len(series), places)), np.zeros((len(series), places))
    order = batch.order[series[:, None], columns]
    order = _chosen(order, weights[trees[:, None, None], order] > 0, none)
    tree, node = trees, np.zeros(len(series), int)
    for depth in range(grow.max_depth + 1):
        at = order + (tree * (none + 1))[:, None, None]
        s, w = sums.take(at), weights.take(at)
        size = (order[:, 0] != none).sum(axis=1)
        left_s, left_w = s.cumsum(axis=2), w.cumsum(axis=2)
        total_s, total_w = left_s[:, 0, -1], left_w[:, 0, -1]
        value[tree, node] = total_s / np.maximum(total_w + grow.l2, 1e-300)
        if depth == grow.max_depth or order.shape[2] < 2:
            break
        first_row = (series[tree] * batch.rows.shape[1])[:, None, None]
        x = batch.rows.take((first_row + order) * batch.rows.shape[2] + columns[tree][:, :, None])
        place = np.arange(1, order.shape[2])
        ok = (x[:, :, 1:] > x[:, :, :-1]) & (place >= grow.min_rows) & (size[:, None, None] - place >= grow.min_rows)
        left_s, left_w = left_s[:, :, :-1], left_w[:, :, :-1]
        right_s, right_w = total_s[:, None, None] - left_s, total_w[:, None, None] - left_w
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(ok, left_s * left_s / (left_w + grow.l2) + right_s * right_s / (right_w + grow.l2), -np.inf)
            mean = np.where(order[:, 0] != none, s[:, 0] / w[:, 0], np.nan)
        gain = gain.transpose(0, 2, 1).reshape(len(tree), -1)  # equal gains: the lowest place, then the first column
        best = gain.argmax(axis=1)
        nodes = np.arange(len(tree))
        least = total_s * total_s / np.maximum(total_w + grow.l2, 1e-300) + min_gain[tree]
        uneven = np.fmin.reduce(mean, axis=1) != np.fmax.reduce(mean, axis=1)
        going = np.flatnonzero((gain[nodes, best] > least) & uneven)
        if not len(going):
            break
        i, j = np.divmod(best[going], len(columns[0]))
        low, high = x[going, j, i], x[going, j, i + 1]
        middle = low + (high - low) / 2
        middle = np.where((low <= middle) & (middle < high), middle, low)  # strictly below the next value
        tree, node, order = tree[going], node[going], order[going]
        chosen = columns[tree, j]
        feature[tree, node], threshold[tree, node] = chosen, middle
        goes_left = batch.rows[series[tree], : none + 1, chosen] <= middle[:, None]
        left = goes_left.take(order + (np.arange(len(tree)) * (none + 1))[:, None, None])
        if depth + 1 == grow.max_depth:  # leaves need their sums alone
            order, left = order[:, :1], left[:, :1]
        real = order != none
        order = _chosen(np.concatenate([order, order]), np.concatenate([real & left, real & ~left]), none)
        tree, node = np.concatenate([tree, tree]), np.concatenate([2 * node + 1, 2 * node + 2])
    return _descend(batch, series, feature, threshold, value)


def _descend(batch: _Batch, series: np.ndarray, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row falls into."""
    length, width = batch.rows.shape[1:]
    first_cell = (series[:, None] * length + np.arange(length)) * width
    root = np.arange(len(series))[:, None] * value.shape[1]
    node = np.zeros((len(series), length), int)
    while True:
        at = root + node
        used = feature.take(at)
        inner = used >= 0
        if not inner.any():
            return value.take(at)
        right = batch.rows.take(first_cell + used) > threshold.take(at)
        node = np.where(inner, 2 * node + 1 + right, node)


def _in_batches(series: Sequence[Series], trees_each: int) -> list[Sequence[Series]]:
    if not series:
        return []
    cells = trees_each * max(s.X.shape[0] for s in series) * series[0].X.shape[1]
    size = max(1, CELLS_AT_ONCE // cells)
    return [series[at : at + size] for at in range(0, len(series), size)]


@cache
def _boosting_draws(n: int, k: int, trees: int, rows: float, columns: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``n`` rows and ``k`` columns each tree sees; the same for all series of a length."""
    rng = np.random.default_rng(seed)
    width = max(1, int(round(columns * k)))
    seen, used = np.ones((trees, n), bool), np.tile(np.arange(width), (trees, 1))
    for tree in range(trees):
        if rows < 1.0:
            seen[tree] = rng.random(n) < rows
        if width < k:
            used[tree] = np.sort(rng.choice(k, width, replace=False))
    return seen, used


def boosted_predictions(
    series: Sequence[Series],
    n_trees: int = 1000,
    learning_rate: float = 0.01,
    max_depth: int = 3,
    row_sample: float = 0.7,
    column_sample: float = 0.7,
    l2: float = 1.0,
    seed: int = 42,
) -> list[np.ndarray]:
    """Fit boosted trees on squared loss to each series and predict its rows ahead."""
    found = []
    for part in _in_batches(series, 1):
        batch, all_series = _Batch(part), np.arange(len(part))
        predicted = np.repeat([[s.y.mean()] for s in part], batch.rows.shape[1], axis=1)
        draws = [_boosting_draws(len(s.y), s.X.shape[1], n_trees, row_sample, column_sample, seed) for s in part]
        sampled = np.zeros((n_trees, len(part), batch.n + 1), bool)
        for i, (seen, _) in enumerate(draws):
            sampled[:, i, : seen.shape[1]] = seen
        columns = np.stack([used for _, used in draws], axis=1)
        grow, min_gain = Growth(max_depth, l2), np.full(len(part), 1e-6)
        for tree in range(n_trees):
            weights = sampled[tree].astype(np.float64)
            residual = (batch.y - predicted[:, : batch.n + 1]) * weights
            predicted += learning_rate * _tree_values(batch, all_series, columns[tree], residual, weights, grow, min_gain)
        found += batch.split(predicted, part)
    return found


@cache
def _bootstrap_counts(n: int, trees: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(trees)]).astype(np.float64)


def forest_predictions(
    series: Sequence[Series], n_trees: int = 500, max_depth: int = 5, min_rows_per_leaf: int = 2, seed: int = 42
) -> list[np.ndarray]:
    """Fit a bagged forest to each series; a leaf predicts the weighted mean label of its rows."""
    found = []
    for part in _in_batches(series, n_trees):
        batch, k = _Batch(part), part[0].X.shape[1]
        owner = np.repeat(np.arange(len(part)), n_trees)
        weights = np.zeros((len(part), n_trees, batch.n + 1))
        for i, s in enumerate(part):
            weights[i, :, : len(s.y)] = _bootstrap_counts(len(s.y), n_trees, seed)
        weights = weights.reshape(len(owner), -1)
        scale = np.array([max(1.0, float(np.abs(s.y).max())) ** 2 * len(s.y) for s in part])
        values = _tree_values(
            batch,
            owner,
            np.tile(np.arange(k), (len(owner), 1)),
            weights * batch.y[owner],
            weights,
            Growth(max_depth, min_rows=min_rows_per_leaf),
            1e-12 * scale[owner],
        )
        found += batch.split(values.reshape(len(part), n_trees, -1).mean(axis=1), part)
    return found
