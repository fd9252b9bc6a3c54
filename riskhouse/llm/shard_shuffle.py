"""A uniform shuffle of a table into shards whose row counts differ by one at most.

1. Every partition is permuted locally (a sort by a hash of the key) and saved with each
   row's place in it.
2. The partitions' row counts give a communication matrix: how many rows each partition
   sends to each shard.  A uniform shuffle has multivariate hypergeometric counts, so
   drawing them keeps the shuffle uniform while the shard sizes are exact.
3. The rows are exchanged once, to blocks of their shard, and permuted again there.

Only counts pass the driver.  The saved partitions make a retry after a lost executor
see the same places.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.llm.hypergeometric import split_sample
from riskhouse.llm.scratch import Scratch

BLOCK_ROWS = 20_000
_PLACE_BITS = 33  # monotonically_increasing_id: partition above, place in it below


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows ``(row, shard, slot)``: each input row as a struct, its shard and its slot there.

    Slots run from 0 without gaps in each shard.  Keys may be NULL or repeat.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "shard_shuffle")
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    draw = lambda n: F.xxhash64(F.lit(seed * 4 + n), F.col("row").getField(key))
    local = whole.sortWithinPartitions(draw(0)).select("row", F.monotonically_increasing_id().alias("place"))
    local = scratch.save(local, "permuted")

    source = F.shiftright("place", _PLACE_BITS)
    counts = {r[0]: r[1] for r in local.groupBy(source).count().collect()}
    matrix = communication_matrix(counts.values(), shards, seed)
    ends = spark.createDataFrame(
        [(int(p), [int(x) for x in row.cumsum()]) for p, row in zip(counts, matrix, strict=True)],
        "source long, ends array<long>",
    )
    blocks = max(1, -(-sum(counts.values()) // (shards * block_rows)))
    index = F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    sent = (
        local.withColumn("source", source)
        .join(F.broadcast(ends), "source")  # one row per input partition, gathered above
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= index)))
        .withColumn("block", F.pmod(draw(1), F.lit(blocks)).cast("int"))
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    starts = scratch.save(starts, "starts")
    order = Window.partitionBy("shard", "block").orderBy(draw(2), "place")
    numbered = sent.select("row", "shard", "block", (F.row_number().over(order) - 1).cast("long").alias("nth"))
    return numbered.join(starts, ["shard", "block"]).select("row", "shard", (F.col("start") + F.col("nth")).alias("slot"))


def communication_matrix(counts: Iterable[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, drawn as a uniform shuffle would.

    Row sums are ``counts``; column sums differ by one at most.  The shards' room is split
    between two halves of the partitions, then within each half, down to single ones.
    """
    counts = np.array(list(counts), np.int64)
    draw, matrix = np.random.default_rng(seed), np.zeros((len(counts), shards), np.int64)

    def deal(first: int, last: int, room: np.ndarray) -> None:
        if last - first == 1:
            matrix[first] = room
            return
        middle = (first + last) // 2
        sent = split_sample(draw, room, int(counts[first:middle].sum()))
        deal(first, middle, sent)
        deal(middle, last, room - sent)

    if len(counts):
        deal(0, len(counts), (int(counts.sum()) + shards - 1 - np.arange(shards)) // shards)
    return matrix
