"""Numbering the rows of a distributed table in sorted order, without gathering them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.llm.scratch import Scratch

_ROW_BITS = 33  # monotonically_increasing_id keeps the place in a partition in its low 33 bits


def number_rows(rows: DataFrame, order: list[str], scratch: Scratch, name: str, within: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``position``: 0, 1, 2 ... by ``order`` (NULL first), anew for each value of ``within``.

    The rows are dealt to tasks by ranges of the sort columns and stored; one count per task
    and value then tells where each task's rows begin.  Rows equal in all of ``order`` share
    a task, so end ``order`` with a column that tells rows apart.  ``within`` holds no NULL.
    ``rows`` are read twice, so store them first if they are dear to compute.
    """
    dealt = rows.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
    dealt = scratch.save(dealt.withColumn("_at", F.monotonically_increasing_id()), name)
    dealt = dealt.withColumn("_task", F.shiftright("_at", _ROW_BITS))
    runs = dealt.groupBy(*within, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    runs = runs.select(*within, "_task", (before - F.col("_first")).alias("_shift"))
    placed = dealt.join(runs, [*within, "_task"])
    return placed.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("position"))
