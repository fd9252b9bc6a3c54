"""Intermediate tables that several steps of one job read.

They are Parquet files in the session's shared checkpoint folder, so a lost executor
costs a re-read, not a recomputation, and every executor sees the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskhouse.sources.tables import remove_path


class Scratch:
    """A new folder for one run's intermediate tables.

    ``save`` writes a table and returns it as read back; ``drop`` removes tables that
    no later step reads.  Tables behind a returned DataFrame have to stay until that
    DataFrame has been consumed, so they are left to the clean-up of the checkpoint
    folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        base = base or spark.conf.get("spark.sql.warehouse.dir")
        self.folder = f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._saved: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        self._saved.add(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._saved:
                remove_path(self.spark, f"{self.folder}/{name}")
                self._saved.discard(name)
