"""Packing documents into fixed-length training sequences by constrained best fit.

A sequence never holds two documents of one source or of one duplicate cluster, so a
model can't read a copy, or its neighbour's boilerplate, in the same context.  Documents
longer than a sequence fill whole sequences of their own; only the rest is packed.

The rows are dealt at random (by document id) into groups of bounded size and each group
is packed on its own, so neither a large source nor a large cluster decides the size of a
task.  Nothing is cut off or left out: the placements cover every byte of every document.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 4096

PLACEMENTS = "sequence long, position long, doc_id long, start long, length long"


def pack_documents(documents: DataFrame, capacity: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Where each piece of each document goes.

    ``documents`` has ``doc_id``, ``size``, ``source`` and ``cluster``; a NULL source or
    cluster conflicts with nothing, and rows of size 0 or NULL take one empty placement.
    Returns ``sequence``, ``position`` (offset in the sequence), ``doc_id``, ``start``
    (offset in the document) and ``length``.
    """
    groups = max(1, -(-documents.count() // group_rows))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.xxhash64("source").alias("source"),
        F.col("source").isNull().alias("any_source"),
        F.xxhash64("cluster").alias("cluster"),
        F.col("cluster").isNull().alias("any_cluster"),
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"),
    )
    return rows.groupBy("group").applyInPandas(lambda key, rows: _pack_group(int(key[0]), rows, capacity), PLACEMENTS)


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, given in the order of packing.

    Bins stand ordered by free space.  An item takes the first bin, from the tightest that
    holds it upwards, whose bitmaps have neither its source nor its cluster; ids below 0
    conflict with nothing.
    """
    free: list[tuple[int, int]] = []
    bin_sources: list[int] = []
    bin_clusters: list[int] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit = 1 << source if source >= 0 else 0
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        at = bisect_left(free, (size, -1))
        while at < len(free) and (bin_sources[free[at][1]] & source_bit or bin_clusters[free[at][1]] & cluster_bit):
            at += 1
        if at < len(free):
            room, chosen = free.pop(at)
        else:
            room, chosen = capacity, len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
        bin_sources[chosen] |= source_bit
        bin_clusters[chosen] |= cluster_bit
        insort(free, (room - size, chosen))
        placed.append(chosen)
    return placed


def _pack_group(group: int, rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.assign(rest=rows["size"] % capacity, whole=rows["size"] // capacity)
    rows = rows.sort_values(["rest", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
    packed = rows[(rows["rest"] > 0) | (rows["whole"] == 0)]
    sources = np.where(packed["any_source"], -1, pd.factorize(packed["source"])[0])
    clusters = np.where(packed["any_cluster"], -1, pd.factorize(packed["cluster"])[0])
    bins = np.array(best_fit(packed["rest"].tolist(), sources.tolist(), clusters.tolist(), capacity), dtype=np.int64)
    rests = pd.DataFrame({
        "sequence": bins,
        "position": packed["rest"].groupby(bins).cumsum().to_numpy() - packed["rest"].to_numpy(),
        "doc_id": packed["doc_id"].to_numpy(),
        "start": packed["whole"].to_numpy() * capacity,
        "length": packed["rest"].to_numpy(),
    })
    long = rows[rows["whole"] > 0]
    pieces = long["whole"].to_numpy()
    nth = np.arange(pieces.sum()) - np.repeat(pieces.cumsum() - pieces, pieces)
    wholes = pd.DataFrame({
        "sequence": (bins.max() + 1 if len(bins) else 0) + np.arange(pieces.sum()),
        "position": 0,
        "doc_id": np.repeat(long["doc_id"].to_numpy(), pieces),
        "start": nth * capacity,
        "length": capacity,
    })
    out = pd.concat([rests, wholes], ignore_index=True)
    out["sequence"] += group << 40
    return out
