"""A directed neighbour graph over the vectors of one shard, built and searched in numpy.

Each point's neighbours are proposed by a greedy search for it on the graph so far.  Of
these, robust pruning keeps the nearest, drops every candidate that lies closer to a kept
one than (relaxed by ``alpha``) to the point, and goes on: few edges, in all directions.
Points are handled in batches, so numpy works on whole matrices.
"""

from __future__ import annotations

import numpy as np

DEGREE = 28
BUILD_BEAM = 48
SEARCH_BEAM = 96
EXPANDED_AT_ONCE = 4
BATCH = 256


def build_graph(vectors: np.ndarray, alpha: float = 1.2) -> tuple[np.ndarray, int]:
    """Neighbour lists (-1 where a list ends) and the start point; ``vectors`` have length 1."""
    n = len(vectors)
    draw = np.random.default_rng(n)
    edges = draw.integers(0, n, (n, min(DEGREE, 8)))
    edges = np.pad(np.where(edges == np.arange(n)[:, None], -1, edges), ((0, 0), (0, DEGREE - edges.shape[1])), constant_values=-1)
    start = int(np.argmax(vectors @ vectors.mean(axis=0)))
    for relaxed in (1.0, alpha):
        order = draw.permutation(n)
        for at in range(0, n, BATCH):
            points = order[at : at + BATCH]
            _, _, seen = search_graph(vectors, edges, start, vectors[points], BUILD_BEAM)
            edges[points] = _prune(vectors, points, np.hstack([seen, edges[points]]), relaxed)
            _add_reverse(vectors, edges, points, relaxed)
    return edges.astype(np.int32), start


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Beam search: the nearest points found and their cosines, best first, and all
    points that were expanded or stayed in the beam (-1 where there are fewer)."""
    rows = np.arange(len(queries))
    ids = np.full((len(queries), beam), -1)
    cosines = np.full((len(queries), beam), -np.inf, np.float32)
    ids[:, 0], cosines[:, 0] = start, queries @ vectors[start]
    opened = np.zeros((len(queries), beam), bool)
    known = np.zeros((len(queries), len(vectors)), bool)
    known[:, start] = True
    path = []
    active = rows
    while len(active):
        waiting = np.where(opened[active] | (ids[active] < 0), -np.inf, cosines[active])
        best = np.argpartition(-waiting, EXPANDED_AT_ONCE, axis=1)[:, :EXPANDED_AT_ONCE]
        some = np.take_along_axis(waiting, best, 1) > -np.inf
        going = some.any(axis=1)
        active, best, some = active[going], best[going], some[going]
        if not len(active):
            break
        chosen = np.where(some, ids[active[:, None], best], -1)
        opened[active[:, None], best] = True
        step = np.full((len(queries), EXPANDED_AT_ONCE), -1)
        step[active] = chosen
        path.append(step)
        near = np.where(chosen[:, :, None] >= 0, edges[chosen], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[known[active[:, None], near] & (near >= 0)] = -1
        row, column = np.nonzero(near >= 0)
        found = near[row, column]
        known[active[row], found] = True
        reach = np.full(near.shape, -np.inf, np.float32)
        reach[row, column] = np.einsum("ij,ij->i", queries[active[row]], vectors[found])
        all_ids = np.hstack([ids[active], near])
        all_cosines = np.hstack([cosines[active], reach])
        all_opened = np.hstack([opened[active], np.zeros(near.shape, bool)])
        top = np.argpartition(-all_cosines, beam - 1, axis=1)[:, :beam]
        ids[active] = np.take_along_axis(all_ids, top, 1)
        cosines[active] = np.take_along_axis(all_cosines, top, 1)
        opened[active] = np.take_along_axis(all_opened, top, 1)
    order = np.argsort(-cosines, axis=1, kind="stable")
    ids, cosines = np.take_along_axis(ids, order, 1), np.take_along_axis(cosines, order, 1)
    return ids, cosines, np.hstack([ids, *path])


def _prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, alpha: float) -> np.ndarray:
    candidates = np.where(candidates == points[:, None], -1, candidates)
    candidates.sort(axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates = candidates[:, (candidates >= 0).any(axis=0)]
    kept = np.full((len(points), DEGREE), -1)
    if not candidates.size:
        return kept
    near = vectors[candidates]
    apart = lambda cosine: np.sqrt(np.maximum(2 - 2 * cosine, 0))
    distance = apart(np.einsum("ijk,ik->ij", near, vectors[points]))
    distance[candidates < 0] = np.inf
    between = apart(near @ near.transpose(0, 2, 1)) * alpha
    rows = np.arange(len(points))
    left = distance.copy()
    for place in range(DEGREE):
        nearest = left.argmin(axis=1)
        some = left[rows, nearest] < np.inf
        if not some.any():
            break
        kept[some, place] = candidates[rows, nearest][some]
        left[between[rows, nearest] <= distance] = np.inf
        left[rows, nearest] = np.inf
    return kept


def _add_reverse(vectors: np.ndarray, edges: np.ndarray, points: np.ndarray, alpha: float) -> None:
    """Each new neighbour also gets an edge back; full lists are pruned again."""
    sources, targets = np.repeat(points, DEGREE), edges[points].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    changed, first, counts = np.unique(targets, return_index=True, return_counts=True)
    for at in range(0, len(changed), BATCH):
        part, start, count = changed[at : at + BATCH], first[at : at + BATCH], counts[at : at + BATCH]
        incoming = np.full((len(part), count.max()), -1)
        row = np.repeat(np.arange(len(part)), count)
        nth = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
        incoming[row, nth] = sources[np.repeat(start, count) + nth]
        edges[part] = _prune(vectors, part, np.hstack([edges[part], incoming]), alpha)
