"""The append-only audit log of task runs.

Serial ids are assigned without a global sort or a single-partition window: the
new records are materialized once, their per-partition row counts (one number
per partition) give each partition an offset, and every row's id is
``first claimed id + partition offset + position in partition``.  Ids are claimed from the
store before they are used, so appends that run at once get different ones; a failed append
leaves a gap.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.schemas import AUDIT_LOG, TASK_RUNS
from riskhouse.sources.tables import TableStore, checkpointed

LOG = logging.getLogger(__name__)
AUDIT_TABLE = "audit/etl_audit_logs"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


@dataclass
class AuditResult:
    rows: DataFrame
    written: bool
    error: str | None = None


def _with_serial_ids(records: DataFrame, store: TableStore, table: str) -> DataFrame:
    spark = records.sparkSession
    tagged = records.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    tagged = checkpointed(tagged, store, "work/audit_batch")
    sizes = sorted(tagged.groupBy("_part").count().collect())
    starts = [0] + list(accumulate(n for _, n in sizes))[:-1]
    offsets = spark.createDataFrame(
        [(int(p), int(s)) for (p, _), s in zip(sizes, starts)], "_part int, _offset bigint"
    )
    first = store.claim(f"{table}/next_id", sum(n for _, n in sizes))
    return tagged.join(offsets, "_part").withColumn("log_id", F.lit(first) + F.col("_offset") + F.col("_pos"))


def audit_append(records: DataFrame, store: TableStore, table: str = AUDIT_TABLE) -> AuditResult:
    """Append run records to the audit log, creating it when absent.

    NULL durations become 0.0; ids are distinct and above every id already in
    the log; ``created_at`` is the append time.  Earlier rows are never
    rewritten.  A failed write is logged and reported, never raised, so the
    audited task is not failed by its audit record.
    """
    try:
        base = records.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TASK_RUNS.fields]
        ).withColumn("duration_seconds", F.coalesce("duration_seconds", F.lit(0.0)))
        numbered = _with_serial_ids(base, store, table).withColumn("created_at", F.current_timestamp())
        rows = store.append(numbered.select(*[f.name for f in AUDIT_LOG.fields]), table)
    except Exception as err:  # reported, never raised: auditing must not fail the task
        LOG.warning("audit log write failed: %s", err)
        return AuditResult(records.sparkSession.createDataFrame([], AUDIT_LOG), False, str(err))
    return AuditResult(rows, True)
