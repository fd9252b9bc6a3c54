"""Union-find over links that are a distributed table.

Each round hangs a node's larger neighbours under its smallest one and then the node
itself under that one, so every tree flattens to a star around its smallest node after a
few rounds.  No node's links are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of all linked nodes.

    ``links`` has the columns ``a`` and ``b``; nodes without links are not returned.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = scratch.save(links, f"{name}_0")
    before, last = None, f"{name}_0"
    for turn in range(1, 10_000):
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        # Larger neighbours of each node go under its smallest neighbour (or itself).
        hung = both.where("b > a").join(smallest, "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        )
        # Then each node's other smaller neighbours, and the node, go under the smallest.
        hung = scratch.save(hung.distinct(), f"{name}_{turn}_large")
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = scratch.save(moved.distinct(), f"{name}_{turn}")
        scratch.drop(last, f"{name}_{turn}_large")
        last = f"{name}_{turn}"
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
