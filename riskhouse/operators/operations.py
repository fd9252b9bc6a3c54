"""Operational reports over scheduled-task run records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILED = "FAILED"

# Relative error of the quantile sketches: 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def task_failure_summary(runs: DataFrame) -> DataFrame:
    """Attempts, failures, failure rate, retries and the latest failure per task.

    Every record counts, a record reported twice counting twice.
    """
    failed = F.col("status") == FAILED
    return runs.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(failed, 1)).alias("failures"),
        (F.count(F.when(failed, 1)) / F.count(F.lit(1))).alias("failure_rate"),
        F.count(F.when(F.col("try_number") > 1, 1)).alias("retried"),
        F.max(F.when(failed, F.col("execution_date"))).alias("last_failure"),
    )


def task_duration_quantiles(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of run time per task.

    A mergeable quantile sketch per group: partial sketches are built map-side
    and merged after the shuffle, so a hot task does not gather its runs in one
    place.  Each returned value is an observed duration.
    """
    timed = runs.where(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (
        timed.groupBy("dag_id", "task_id")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select(
            "dag_id",
            "task_id",
            "runs",
            F.col("_q").getItem(0).alias("p50_seconds"),
            F.col("_q").getItem(1).alias("p95_seconds"),
        )
    )


TASK_FAILURE_SUMMARY_SQL = """
SELECT dag_id, task_id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / count(*) AS failure_rate,
       count(*) FILTER (WHERE try_number > 1) AS retried,
       max(execution_date) FILTER (WHERE status = 'FAILED') AS last_failure
FROM task_runs
GROUP BY dag_id, task_id
"""
