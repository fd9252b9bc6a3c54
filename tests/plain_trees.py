"""The tree ensembles grown one series, tree and node at a time, to compare the batched ones with."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    feature: np.ndarray  # -1 marks a leaf
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        node = np.zeros(len(X), dtype=np.int64)
        while True:
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                return self.value[node]
            rows = np.nonzero(inner)[0]
            go_left = X[rows, f[inner]] <= self.threshold[node[inner]]
            node[rows] = np.where(go_left, self.left[node[inner]], self.right[node[inner]])


def _best_split(Xn, s, w, lam, min_weight, min_count, min_gain):
    """Best (column, threshold) of a node by the gain ``S_L^2/(W_L+lam) + S_R^2/(W_R+lam) - S^2/(W+lam)``.

    ``s`` are per-row sums (gradients or weighted labels) and ``w`` row weights,
    or None when every weight is 1; each row of the node is a distinct row, so
    row counts are positions.  All columns of ``Xn`` are searched at once.
    """
    m, k = Xn.shape
    if m < max(2, 2 * min_count):
        return None
    # Equal per-row values (labels, or gradients) leave no split with positive gain.
    per_row = s if w is None else s / w
    if per_row.min() == per_row.max():
        return None
    order = Xn.argsort(axis=0, kind="stable")
    xs = Xn[order, np.arange(k)]
    left_rows = np.arange(1, m, dtype=np.float64)[:, None]
    right_rows = m - left_rows
    ok = xs[1:] > xs[:-1]
    if min_count > 1:
        ok &= (left_rows >= min_count) & (right_rows >= min_count)
    if w is None:
        S = s[order].cumsum(axis=0)
        s_tot, w_tot = S[-1, 0], float(m)
        SL, WL, WR = S[:-1], left_rows, right_rows
    else:
        cum = np.stack((s, w))[:, order].cumsum(axis=1)
        s_tot, w_tot = cum[0, -1, 0], cum[1, -1, 0]
        SL, WL = cum[0, :-1], cum[1, :-1]
        WR = w_tot - WL
    if min_weight > 1 or w is not None:
        ok &= (WL >= min_weight) & (WR >= min_weight)
    if not ok.any():
        return None
    SR = s_tot - SL
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = SL * SL / (WL + lam) + SR * SR / (WR + lam)
    gain[~ok] = -np.inf
    flat = int(gain.argmax())
    i, j = divmod(flat, k)
    if not gain[i, j] - s_tot * s_tot / (w_tot + lam) > min_gain:
        return None
    lo, hi = xs[i, j], xs[i + 1, j]
    mid = lo + (hi - lo) / 2.0
    # Rows at or below the threshold go left; keep it strictly below the next value.
    return j, (mid if lo <= mid < hi else lo)


def _grow(X, s, w, features, max_depth, lam, min_weight, min_count, min_gain, leaf_value, unit_weights=False):
    feature, threshold, left, right, value = [], [], [], [], []
    Xf = X[:, features]

    def new_node():
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(0.0)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(len(X)), 0)]
    while stack:
        node, rows, depth = stack.pop()
        # Added one by one in order of the first feature, as rounding can decide between equal splits.
        first = rows[Xf[rows, 0].argsort(kind="stable")]
        value[node] = leaf_value(s[first].cumsum()[-1], w[first].cumsum()[-1])
        if depth >= max_depth:
            continue
        split = _best_split(
            Xf[rows], s[rows], None if unit_weights else w[rows], lam, min_weight, min_count, min_gain
        )
        if split is None:
            continue
        j, thr = split
        mask = Xf[rows, j] <= thr
        feature[node], threshold[node] = int(features[j]), thr
        left[node], right[node] = new_node(), new_node()
        stack.append((right[node], rows[~mask], depth + 1))
        stack.append((left[node], rows[mask], depth + 1))
    return Tree(
        np.array(feature, dtype=np.int64),
        np.array(threshold, dtype=np.float64),
        np.array(left, dtype=np.int64),
        np.array(right, dtype=np.int64),
        np.array(value, dtype=np.float64),
    )


@dataclass
class BoostedTrees:
    base: float
    trees: list[Tree]
    learning_rate: float

    def predict(self, X: np.ndarray) -> np.ndarray:
        out = np.full(len(X), self.base, dtype=np.float64)
        for tree in self.trees:
            out += self.learning_rate * tree.predict(X)
        return out


def boosted_trees(
    X: np.ndarray,
    y: np.ndarray,
    n_trees: int = 1000,
    learning_rate: float = 0.01,
    max_depth: int = 3,
    row_sample: float = 0.7,
    column_sample: float = 0.7,
    l2: float = 1.0,
    min_child_weight: float = 1.0,
    seed: int = 42,
) -> BoostedTrees:
    """Fit boosted regression trees on squared loss."""
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n, k = X.shape
    rng = np.random.default_rng(seed)
    base = float(y.mean())
    pred = np.full(n, base)
    n_cols = max(1, int(round(column_sample * k)))
    ones = np.ones(n)
    trees = []
    for _ in range(n_trees):
        rows = np.nonzero(rng.random(n) < row_sample)[0] if row_sample < 1.0 else np.arange(n)
        cols = np.sort(rng.choice(k, n_cols, replace=False)) if n_cols < k else np.arange(k)
        if len(rows) == 0:
            continue
        grad = pred - y
        tree = _grow(
            X[rows],
            grad[rows],
            ones[rows],
            cols,
            max_depth,
            l2,
            min_child_weight,
            1,
            1e-6,
            lambda g_sum, h_sum: -g_sum / (h_sum + l2),
            unit_weights=True,
        )
        pred += learning_rate * tree.predict(X)
        trees.append(tree)
    return BoostedTrees(base, trees, learning_rate)


@dataclass
class Forest:
    trees: list[Tree]

    def predict(self, X: np.ndarray) -> np.ndarray:
        return np.mean([t.predict(X) for t in self.trees], axis=0)


def random_forest(
    X: np.ndarray,
    y: np.ndarray,
    n_trees: int = 500,
    max_depth: int = 5,
    min_rows_per_leaf: int = 2,
    seed: int = 42,
) -> Forest:
    """Fit a bagged forest; a leaf predicts the weighted mean label of its bootstrap rows."""
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n, k = X.shape
    rng = np.random.default_rng(seed)
    all_cols = np.arange(k)
    scale = max(1.0, float(np.abs(y).max())) ** 2
    trees = []
    for _ in range(n_trees):
        counts = np.bincount(rng.integers(0, n, n), minlength=n).astype(np.float64)
        rows = np.nonzero(counts)[0]
        w = counts[rows]
        tree = _grow(
            X[rows],
            w * y[rows],
            w,
            all_cols,
            max_depth,
            0.0,
            0.0,
            min_rows_per_leaf,
            1e-12 * scale * n,
            lambda s_sum, w_sum: s_sum / w_sum,
        )
        trees.append(tree)
    return Forest(trees)
