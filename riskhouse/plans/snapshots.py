"""Dated snapshots of stored tables and landed raw objects, and their restore.

A backup folder holds one :class:`TableStore` per date.  A table that hasn't changed since another
date's snapshot is not copied again: the new snapshot names the same files.  Landed objects are
kept by the digest of their bytes, so equal bytes are stored once over all dates.  Since files never
change, a restored table names the snapshot's own files: keep a snapshot while live tables use it.

Each snapshot, and each restore, becomes valid with one commit.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskhouse.sources.tables import TableStore, list_dir, remove_staged

_log = logging.getLogger(__name__)

SNAPSHOT_RESULT = "table_name string, status string, row_count bigint"
RESTORE_RESULT = "item string, kind string, status string, amount bigint"
ARCHIVE_COLUMNS = ["snapshot_date", "object_key", "size_bytes", "sha256", "content"]
OBJECT_LIST = "raw_objects"
CONTENTS = "contents"


def snapshot_ids(spark: SparkSession, root: str) -> list[str]:
    """The dates that have a snapshot, oldest first."""
    return [name for name in list_dir(spark, root) if name != CONTENTS]


def table_snapshot(tables: dict[str, DataFrame], root: str, ds: str, live: TableStore | None = None) -> DataFrame:
    """Save each non-empty table in the snapshot ``ds`` under ``root``.

    Returns (table_name, status, row_count) with status 'saved', 'empty' or 'failed'; a
    failing table does not stop the others.  A rerun replaces the date's snapshot: an
    empty table is no longer part of it, and one that failed keeps its last whole save.
    Tables of the store ``live`` that some snapshot holds unchanged are not copied.
    """
    spark = next(iter(tables.values())).sparkSession
    backup, changes, results = TableStore(spark, f"{root}/{ds}"), {}, []
    versions = {n: json.dumps(e["parts"]) for n, e in live.state()[1]["tables"].items()} if live else {}
    known = _saved_versions(spark, root) if live else {}
    for name, df in tables.items():
        try:
            entry = known.get((name, versions.get(name)))
            if entry is None and not df.isEmpty():
                entry = backup.stage(df, f"tables/{name}")
                entry |= {"rows": backup.open(entry).count(), "version": versions.get(name)}
            changes[name] = entry
            results.append((name, "saved" if entry else "empty", entry["rows"] if entry else 0))
        except Exception:  # a failing table is reported and the others go on
            _log.exception("table %s was not saved in snapshot %s", name, ds)
            results.append((name, "failed", 0))
    backup.commit(changes)
    return spark.createDataFrame(results, SNAPSHOT_RESULT)


def _saved_versions(spark: SparkSession, root: str) -> dict[tuple[str, str], dict]:
    saved = {}
    for ds in snapshot_ids(spark, root):
        for name, entry in TableStore(spark, f"{root}/{ds}").state()[1]["tables"].items():
            if entry.get("version"):
                saved[name, entry["version"]] = entry
            saved[name, json.dumps(entry["parts"])] = entry  # what a restored table looks like
    return saved


def raw_snapshot(objects: DataFrame, root: str, ds: str) -> DataFrame:
    """Archive every landed object in the snapshot ``ds``, replacing that date's objects.

    With no objects nothing is written and no rows come back.
    """
    spark = objects.sparkSession
    listed = objects.select(
        F.to_date(F.lit(ds)).alias("snapshot_date"),
        "object_key",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        "last_modified",
    )
    if objects.isEmpty():
        return spark.createDataFrame([], listed.withColumn("content", F.lit(b"")).schema).select(*ARCHIVE_COLUMNS)
    pool = TableStore(spark, f"{root}/{CONTENTS}")
    contents = objects.select(F.sha2("content", 256).alias("sha256"), "content").dropDuplicates(["sha256"])
    if pool.exists(CONTENTS):
        contents = contents.join(pool.read(CONTENTS).select("sha256"), "sha256", "left_anti")
    pool.append(contents, CONTENTS)
    TableStore(spark, f"{root}/{ds}").write(listed, OBJECT_LIST)
    return archived_objects(spark, root, ds).select(*ARCHIVE_COLUMNS)


def archived_objects(spark: SparkSession, root: str, ds: str) -> DataFrame:
    """The objects of snapshot ``ds`` with their bytes."""
    listed = TableStore(spark, f"{root}/{ds}").read(OBJECT_LIST)
    contents = TableStore(spark, f"{root}/{CONTENTS}").read(CONTENTS).join(listed, "sha256", "left_semi")
    return listed.join(contents.dropDuplicates(["sha256"]), "sha256")  # two runs at once may both have stored some


def snapshot_restore(
    spark: SparkSession,
    root: str,
    ds: str,
    table_names: list[str],
    live: TableStore,
    objects_table: str,
    overwrite: bool = False,
) -> DataFrame:
    """Replace live tables and landed objects with the contents of snapshot ``ds``, all at once.

    An unknown ``ds`` fails and changes nothing; so does a restore over existing live data without
    ``overwrite``, and one that finds a damaged table.  A listed table absent from the snapshot is
    reported as 'missing' and skipped.  Objects are written back under their keys; live objects
    with other keys are kept.
    """
    if ds not in snapshot_ids(spark, root):
        raise ValueError(f"unknown snapshot {ds!r}")
    backup = TableStore(spark, f"{root}/{ds}")
    saved = backup.state()[1]["tables"]
    chosen = [name for name in table_names if name in saved]
    if not overwrite:
        asked = chosen + ([objects_table] if OBJECT_LIST in saved else [])
        if clashes := [name for name in asked if live.exists(name)]:
            raise ValueError(f"restore would replace live data {clashes}; pass overwrite=True")
    changes: dict[str, dict] = {}
    staged: list[dict] = []
    results = [(name, "table", "missing", 0) for name in table_names if name not in saved]
    committed = False
    try:
        for name in chosen:
            table = backup.open(saved[name])
            table.write.format("noop").mode("overwrite").save()  # reads every value, so damaged files fail here
            rows = table.count()
            if rows != saved[name]["rows"]:
                raise ValueError(f"snapshot {ds!r} of table {name!r} is damaged; no live table was touched")
            changes[name] = {"schema": saved[name]["schema"], "parts": saved[name]["parts"]}
            results.append((name, "table", "restored", rows))
        restored = spark.createDataFrame(results, RESTORE_RESULT)
        if OBJECT_LIST in saved:
            archive = archived_objects(spark, root, ds)
            back = archive.select("object_key", "last_modified", "size_bytes", "content")
            if live.exists(objects_table):
                back = live.read(objects_table).join(back.select("object_key"), "object_key", "left_anti").unionByName(back)
            changes[objects_table] = live.stage(back, objects_table)
            staged.append(changes[objects_table])
            item = [F.col("object_key").alias("item"), F.lit("object").alias("kind"), F.lit("restored").alias("status")]
            restored = restored.unionByName(backup.read(OBJECT_LIST).select(*item, F.col("size_bytes").alias("amount")))
        live.commit(changes)
        committed = True
        return restored
    finally:
        if not committed:
            remove_staged(spark, staged)


def today(days_ago: int = 0) -> str:
    return (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=days_ago)).date().isoformat()
