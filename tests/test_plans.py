"""Warehouse publish, snapshots and restore, the audit log and the daily refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from riskhouse import jobs
from riskhouse.operators import staging
from riskhouse.plans import snapshots as snap
from riskhouse.plans.audit import AUDIT_TABLE, audit_append
from riskhouse.plans.daily import run_daily_refresh
from riskhouse.plans.upserts import append_versions, upsert_versions
from riskhouse.plans.warehouse import FOREIGN_KEY_VIOLATIONS, PRIMARY_KEY_VIOLATIONS, PUBLISHED, WarehouseCheckError, check_keys, refresh_warehouse
from riskhouse.sources.price_feed import flatten_latest
from riskhouse.sources.tables import export_csv, RawTables, TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="riskhouse-store-"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_publishes_what_the_queries_compute(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)
    counts = {r.relation: r.row_count for r in refresh_warehouse(raw.incidents, flatten_latest(raw.price_feed), store).collect()}
    for name in PUBLISHED:
        expected = getattr(jobs, name)(spark, sf0001)
        assert counts[name] == expected.count()
        assert _same(store.read(name), expected)
    assert counts["stg_attacks"] == jobs.stg_attacks(spark, sf0001).count()
    assert counts["stg_economy"] == jobs.stg_economy(spark, sf0001).count()


def test_dashboard_reports_from_published_tables(spark, sf0001):
    from riskhouse.plans.warehouse import dashboard_reports

    raw = RawTables(spark, sf0001)
    store = _store(spark)
    refresh_warehouse(raw.incidents, flatten_latest(raw.price_feed), store).collect()
    for name, df in dashboard_reports(store).items():
        assert _same(df, getattr(jobs, name)(spark, sf0001)), name


def test_published_tables_answer_sql(spark, sf0001):
    from riskhouse.plans.warehouse import register_views

    raw = RawTables(spark, sf0001)
    store = _store(spark)
    refresh_warehouse(raw.incidents, flatten_latest(raw.price_feed), store).collect()
    assert "fact_attacks" in register_views(store)
    for name in ("fact_attacks", "dim_location"):
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == store.read(name).count() > 0


def test_failed_refresh_keeps_published_tables(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)
    index = flatten_latest(raw.price_feed)
    refresh_warehouse(raw.incidents, index, store).collect()
    before = {name: store.read(name).count() for name in PUBLISHED}
    # Made-up bad row: 30 February of a year, as a brand-new event.
    bad = raw.incidents.limit(1).withColumn("eventid", F.lit(-1).cast("bigint")).withColumn(
        "imonth", F.lit(2).cast("bigint")
    ).withColumn("iday", F.lit(30).cast("bigint")).withColumn("iyear", F.lit(2001).cast("bigint"))
    with pytest.raises(Exception):
        refresh_warehouse(raw.incidents.unionByName(bad), index, store).collect()
    assert {name: store.read(name).count() for name in PUBLISHED} == before
    assert not store.unused_folders()


def test_snapshot_then_restore_is_identity(spark, sf0001):
    store = _store(spark)
    root = store.path("snapshots")
    # Made-up table with NULL, empty and space-padded text, which must come back apart.
    tricky = spark.createDataFrame([(1, None), (2, ""), (3, " a "), (4, "x\ny")], "k int, v string")
    empty = spark.createDataFrame([], "k int")
    result = {r.table_name: (r.status, r.row_count) for r in snap.table_snapshot({"tricky": tricky, "nothing": empty}, root, "2024-01-07").collect()}
    assert result == {"tricky": ("saved", 4), "nothing": ("empty", 0)}
    objects = spark.read.parquet(os.path.join(sf0001, "incident_files.parquet"))
    archived = snap.raw_snapshot(objects, root, "2024-01-07")
    assert archived.count() == objects.count()
    restored = snap.snapshot_restore(spark, root, "2024-01-07", ["tricky", "nothing"], store, "objects", overwrite=True)
    status = {(r.item, r.kind): (r.status, r.amount) for r in restored.collect()}
    assert status[("tricky", "table")] == ("restored", 4) and status[("nothing", "table")] == ("missing", 0)
    assert _same(store.read("tricky"), tricky) and store.read("tricky").schema == tricky.schema
    live = store.read("objects").select("object_key", "content")
    assert _same(live, objects.select("object_key", "content"))
    with pytest.raises(ValueError):
        snap.snapshot_restore(spark, root, "1999-01-01", ["tricky"], store, "objects", overwrite=True)
    with pytest.raises(ValueError):
        snap.snapshot_restore(spark, root, "2024-01-07", ["tricky"], store, "objects")


def test_audit_ids_are_serial_and_grow(spark, sf0001):
    store = _store(spark)
    runs = spark.read.parquet(os.path.join(sf0001, "task_runs.parquet")).repartition(3)
    first = audit_append(runs, store)
    second = audit_append(runs, store)
    assert first.written and second.written
    n = runs.count()
    ids1 = sorted(r[0] for r in first.rows.select("log_id").collect())
    ids2 = sorted(r[0] for r in second.rows.select("log_id").collect())
    assert ids1 == list(range(1, n + 1)) and ids2 == list(range(n + 1, 2 * n + 1))
    log = store.read(AUDIT_TABLE)
    assert log.count() == 2 * n and log.where(F.col("duration_seconds").isNull()).count() == 0
    nulls = runs.where(F.col("duration_seconds").isNull()).count()
    assert first.rows.where(F.col("duration_seconds") == 0.0).count() >= nulls


def test_daily_refresh_skips_dependants_of_a_failed_task(spark, sf0001):
    store = _store(spark)
    raw = RawTables(spark, sf0001)

    def broken():
        raise RuntimeError("made-up failure for the test")

    steps = {"load_incidents": broken, "load_price_index": lambda: None, "merge_incidents": lambda: None}
    out = {r.task_id: r.status for r in run_daily_refresh(raw, store, steps=steps, run_date=dt.datetime(2024, 1, 7)).collect()}
    assert out == {"load_incidents": "FAILED", "load_price_index": "SUCCESS"}
    log = store.read(AUDIT_TABLE).collect()
    assert {(r.task_id, r.status) for r in log} == {("load_incidents", "FAILED"), ("load_price_index", "SUCCESS")}
    assert all(r.dag_id == "incident_refresh" for r in log)


def test_snapshot_reports_a_failing_table_and_saves_the_rest(spark):
    store = _store(spark)
    good = spark.createDataFrame([(1,)], "k int")
    # A made-up table whose rows cannot be computed.
    bad = spark.range(3).select(F.raise_error(F.lit("made-up failure for the test")).alias("k"))
    out = {r.table_name: (r.status, r.row_count) for r in snap.table_snapshot({"bad": bad, "good": good}, store.path("snapshots"), "2024-02-04").collect()}
    assert out == {"bad": ("failed", 0), "good": ("saved", 1)}


def test_failed_audit_write_is_reported_not_raised(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="riskhouse-audit-")
    store = TableStore(spark, folder)
    with open(os.path.join(folder, "data"), "w") as blocker:
        blocker.write("a file where the data folder should be")
    runs = spark.read.parquet(os.path.join(sf0001, "task_runs.parquet")).limit(3)
    result = audit_append(runs, store)
    assert not result.written and result.error


def test_rerun_of_a_snapshot_never_empties_a_live_table(spark):
    store, day = _store(spark), "2024-03-03"
    root = store.path("snapshots")
    rows = spark.createDataFrame([(1,), (2,)], "k int")
    # A made-up table that starts to write and then fails.
    bad = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") > 900, F.raise_error(F.lit("made up"))).otherwise(1).cast("int").alias("k"))
    snap.table_snapshot({"t": rows, "u": rows}, root, day)
    store.write(rows, "t")
    again = snap.table_snapshot({"t": bad, "u": rows.limit(0)}, root, day)
    assert {r.table_name: r.status for r in again.collect()} == {"t": "failed", "u": "empty"}
    restored = snap.snapshot_restore(spark, root, day, ["t", "u"], store, "objects", overwrite=True)
    assert {r.item: (r.status, r.amount) for r in restored.collect()} == {"t": ("restored", 2), "u": ("missing", 0)}
    assert store.read("t").count() == 2 and not store.exists("u")


def test_csv_export_keeps_padding(spark):
    folder = tempfile.mkdtemp(prefix="riskhouse-csv-")
    export_csv(spark.createDataFrame([(" Padded ",)], "name string"), f"{folder}/out")
    assert [r.value for r in spark.read.text(f"{folder}/out").collect()] == ["name", " Padded "]


def test_tables_switch_together_or_not_at_all(spark):
    store = _store(spark)
    old, new = spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([(2,)], "k int")
    store.commit({name: store.stage(old, name) for name in ("a", "b")})
    reader = store.read("a")
    staged = {name: store.stage(new, name) for name in ("a", "b")}  # a stop here leaves the old tables
    assert store.read("a").first().k == store.read("b").first().k == 1 and len(store.unused_folders()) == 2
    store.commit(staged)
    assert store.read("a").first().k == store.read("b").first().k == 2
    assert reader.first().k == 1  # who reads the earlier version isn't disturbed


def test_key_violations_block_publishing_and_are_stored_in_full(spark, sf0001):
    raw, store = RawTables(spark, sf0001), _store(spark)
    refresh_warehouse(raw.incidents, flatten_latest(raw.price_feed), store)
    tables = {name: store.read(name) for name in PUBLISHED if name != "mart_risk_analysis"}
    check_keys(tables, store)
    # Made-up faults: attack types without their dimension rows, a target listed twice, a date without a key.
    dates = tables["dim_date"]
    faulty = tables | {
        "dim_attack": tables["dim_attack"].limit(0),
        "dim_target": tables["dim_target"].union(tables["dim_target"].limit(1)),
        "dim_date": dates.union(dates.limit(1).withColumn("date_id", F.lit(None).cast(dates.schema["date_id"].dataType))),
    }
    before = store.state()[1]["tables"]["fact_attacks"]
    with pytest.raises(WarehouseCheckError):
        check_keys(faulty, store)
    assert store.state()[1]["tables"]["fact_attacks"] == before
    assert store.read(PRIMARY_KEY_VIOLATIONS).count() == 2
    assert store.read(FOREIGN_KEY_VIOLATIONS).count() >= tables["dim_attack"].count()


def test_unchanged_tables_are_saved_without_copies(spark):
    store, rows = _store(spark), spark.createDataFrame([(1,), (2,)], "k int")
    root = store.path("snapshots")
    tables = {name: store.write(rows, name) for name in ("still", "moving")}
    snap.table_snapshot(tables, root, "2024-01-07", store)
    tables["moving"] = store.write(rows.limit(1), "moving")
    assert [r.row_count for r in snap.table_snapshot(tables, root, "2024-01-14", store).collect()] == [2, 1]
    assert os.listdir(f"{root}/2024-01-14/data/tables") == ["moving"]
    snap.snapshot_restore(spark, root, "2024-01-07", ["still", "moving"], store, "objects", overwrite=True)
    assert store.read("moving").count() == 2


def test_a_damaged_snapshot_leaves_every_live_table(spark):
    store, rows = _store(spark), spark.createDataFrame([(1,), (2,)], "k int")
    root = store.path("snapshots")
    snap.table_snapshot({"first": rows, "second": rows}, root, "2024-01-07")
    for name in ("first", "second"):
        store.write(rows.limit(1), name)
    (damaged,) = TableStore(spark, f"{root}/2024-01-07").state()[1]["tables"]["second"]["parts"][""]
    rows.limit(1).write.mode("overwrite").parquet(damaged)
    with pytest.raises(ValueError):
        snap.snapshot_restore(spark, root, "2024-01-07", ["first", "second"], store, "objects", overwrite=True)
    assert store.read("first").count() == store.read("second").count() == 1 and len(store.unused_folders()) == 0


def test_a_restore_copies_no_table(spark):
    store, rows = _store(spark), spark.createDataFrame([(1, " a"), (2, None)], "k int, v string")
    root = store.path("snapshots")
    snap.table_snapshot({"t": store.write(rows, "t")}, root, "2024-01-07", store)
    store.write(rows.limit(1), "t")
    written = os.listdir(store.path("data", "t"))
    snap.snapshot_restore(spark, root, "2024-01-07", ["t"], store, "objects", overwrite=True)
    assert os.listdir(store.path("data", "t")) == written and _same(store.read("t"), rows)
    assert snap.table_snapshot({"t": store.read("t")}, root, "2024-01-14", store).first().row_count == 2
    assert not os.path.exists(f"{root}/2024-01-14/data")


def test_equal_objects_are_archived_once(spark):
    root = _store(spark).root
    day = dt.datetime(2024, 1, 1)
    objects = spark.createDataFrame([("a", day, b"x"), ("b", day, b"x"), ("c", day, b"")], "object_key string, last_modified timestamp, content binary")
    for ds in ("2024-01-07", "2024-01-14"):
        got = {r.object_key: (r.size_bytes, bytes(r.content)) for r in snap.raw_snapshot(objects, root, ds).collect()}
        assert got == {"a": (1, b"x"), "b": (1, b"x"), "c": (0, b"")}
    assert TableStore(spark, f"{root}/{snap.CONTENTS}").read(snap.CONTENTS).count() == 2


def test_appends_at_once_get_different_ids(spark, sf0001):
    store = _store(spark)
    runs = spark.read.parquet(os.path.join(sf0001, "task_runs.parquet")).limit(50)
    with ThreadPoolExecutor(4) as pool:
        assert all(result.written for result in pool.map(lambda _: audit_append(runs, store), range(4)))
    assert sorted(r.log_id for r in store.read(AUDIT_TABLE).collect()) == list(range(1, 201))


def test_only_repeated_events_are_shuffled_whole(spark):
    """Made-up versions: a copy, a correction, an event without a time, and rows without an id."""
    rows = [(1, 1, "a"), (1, 1, "a"), (2, 1, "old"), (2, 5, "new"), (3, None, "c"), (None, 1, "x"), (None, 2, "y"), (4, 1, "d")]
    versions = spark.createDataFrame(rows, "eventid long, ingested_at long, summary string")
    newest = staging.newest_versions(versions)
    assert _same(newest, staging.latest_versions(versions)) and newest.count() == 5
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(eventid") == 1 and "LeftAnti" in plan and "LeftSemi" in plan


def test_new_events_leave_the_files_of_their_month(spark):
    store, month = _store(spark), 200101 * 10**9
    schema = "eventid long, ingested_at timestamp, summary string"
    day = [dt.datetime(2020, 1, 1 + i) for i in range(3)]

    def merge(*rows):
        merged = upsert_versions(store, "t", spark.createDataFrame(rows, schema))
        changed = merged.arrived.count(), merged.replaced.count()
        store.commit({"t": merged.table})
        return changed, set(store.state()[1]["tables"]["t"]["parts"]["200101"])

    first, files = merge((month + 1, day[1], "a"))
    second, more = merge((month + 2, day[1], "b"), (month + 1, day[0], "older"))
    assert (first, second) == ((1, 0), (1, 0)) and files < more
    third, rewritten = merge((month + 1, day[2], "newer"), (month + 2, day[1], "b"))
    assert third == (1, 1) and not rewritten & more
    assert sorted(r.summary for r in store.read("t").collect()) == ["b", "newer"]


def test_newer_versions_leave_all_stored_files(spark):
    """Made-up versions: corrections, repeats, late ones, and one without a time."""
    store, schema = _store(spark), "eventid long, ingested_at timestamp, summary string"
    day = [dt.datetime(2020, 1, 1 + i) for i in range(4)]
    batches = [
        [(1, day[1], "a"), (2, None, "b"), (3, day[1], "c")],
        [(1, day[2], "a2"), (2, day[1], "b2"), (3, day[0], "older"), (4, day[1], "d")],
        [(1, day[1], "a"), (1, day[3], "a3"), (2, day[1], "b2"), (4, day[1], "d")],
    ]
    files, changes = set(), []
    for rows in batches:
        merged = append_versions(store, "t", spark.createDataFrame(rows, schema))
        changes.append((merged.arrived.count(), sorted(r.summary for r in merged.replaced.collect())))
        store.commit({"t": merged.table})
        now = set(store.state()[1]["tables"]["t"]["parts"][""])
        assert files < now
        files = now
    assert changes == [(3, []), (3, ["a", "b"]), (1, ["a2"])]
    assert sorted(r.summary for r in store.read("t").collect()) == ["a3", "b2", "c", "d"]
    assert not store.unused_folders()
