"""Streaming maintenance of counts and of the fact, checked against batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from riskhouse.operators import dimensions, quality, staging
from riskhouse.operators.fact import fact_attacks
from riskhouse.schemas import INCIDENTS
from riskhouse.sources.tables import TableStore
from riskhouse.streaming.country_year import count_batch, current_counts, start_country_year_counts
from riskhouse.streaming.fact_update import start_fact_updates, update_fact

BASE = dict(
    region_txt="R", provstate=None, city="C", latitude=1.0, longitude=2.0, success=1,
    attacktype1_txt="A", targtype1_txt="T", gname="G", nperps=None, weaptype1_txt="W",
    nkill=1.0, nwound=None, summary=None,
)


def _row(eventid, year, country, when, **changes):
    values = dict(BASE, eventid=eventid, iyear=year, imonth=1, iday=2, country_txt=country,
                  ingested_at=dt.datetime(2020, 1, 1) + dt.timedelta(days=when))
    values.update(changes)
    return tuple(values[f.name] for f in INCIDENTS.fields)


# Made-up arrivals, delivered in three files.
ARRIVALS = [
    [_row(1, 2001, "X", 0), _row(2, 2001, "X", 0), _row(3, 2002, "Y", 0)],
    # event 1 moves to Y 2002; a repeat of event 2; event 3 loses its city
    [_row(1, 2002, "Y", 5), _row(2, 2001, "X", 0), _row(3, 2002, "Y", 6, city=None)],
    # an older version of event 1 arrives late; event 2's newest version is undated
    [_row(1, 2001, "X", 1), _row(2, 1900, "X", 9), _row(4, 2003, "Z", 9, nkill=None)],
]


def _land(spark):
    landing = tempfile.mkdtemp(prefix="riskhouse-landing-") + "/in"
    for rows in ARRIVALS:
        spark.createDataFrame(rows, INCIDENTS).coalesce(1).write.mode("append").parquet(landing)
    return landing, spark.createDataFrame([r for rows in ARRIVALS for r in rows], INCIDENTS)


def _stream(spark, landing):
    return spark.readStream.schema(INCIDENTS).option("maxFilesPerTrigger", 1).parquet(landing)


def _counts(store):
    return {(r.country_name, r.year): r.attack_count for r in current_counts(store).collect()}


def test_counts_follow_corrections_and_ignore_late_versions(spark):
    landing, everything = _land(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="riskhouse-stream-"))
    start_country_year_counts(_stream(spark, landing), store, store.path("_ck")).awaitTermination()
    got = _counts(store)
    assert got == {("Y", 2002): 1, ("Z", 2003): 1}
    # A restart with nothing new changes nothing, and neither does a batch that comes again.
    start_country_year_counts(_stream(spark, landing), store, store.path("_ck")).awaitTermination()
    count_batch(everything, 1, store)
    assert _counts(store) == got
    # What lands later is counted from where the last run stopped.
    spark.createDataFrame([_row(5, 2003, "Z", 20), _row(4, 2003, "X", 20)], INCIDENTS).write.mode("append").parquet(landing)
    start_country_year_counts(_stream(spark, landing), store, store.path("_ck")).awaitTermination()
    assert _counts(store) == {("Y", 2002): 1, ("Z", 2003): 1, ("X", 2003): 1}


def test_a_correction_leaves_the_counted_versions_as_stored(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="riskhouse-stream-"))
    stored = lambda: set(store.state()[1]["tables"]["counted_versions"]["parts"].get("", []))
    count_batch(spark.createDataFrame([_row(1, 2001, "X", 0), _row(2, 2001, "X", 0)], INCIDENTS), 0, store)
    before = stored()
    count_batch(spark.createDataFrame([_row(1, 2001, "Y", 3)], INCIDENTS), 1, store)
    assert before and before < stored() and _counts(store) == {("X", 2001): 1, ("Y", 2001): 1}


def test_fact_updates_equal_a_rebuild(spark):
    landing, everything = _land(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="riskhouse-fact-"))
    econ = spark.createDataFrame([("Y", 2002, 101.0)], "country_name string, year bigint, property_index double")
    start_fact_updates(_stream(spark, landing), econ, store, store.path("_ck")).awaitTermination()
    got, stg = store.read("fact_attacks"), staging.stg_attacks(everything)
    want = fact_attacks(stg, econ)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sorted(r[0] for r in got.select("event_id").collect()) == [1, 3, 4]
    assert got.where((F.col("event_id") == 1) & F.col("economy_id").isNotNull()).count() == 1
    # Each key of the fact has its parent, the economy included.
    tables = {name: store.read(name) for name in quality.WAREHOUSE_PRIMARY_KEYS}
    assert quality.foreign_key_check(tables).count() == 0 and quality.primary_key_check(tables).count() == 0
    narratives = dimensions.dim_narrative(stg)
    assert tables["dim_narrative"].exceptAll(narratives).count() == 0 and narratives.count() == 3


def test_only_touched_months_are_written(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="riskhouse-months-"))
    econ = spark.createDataFrame([], "country_name string, year bigint, property_index double")
    month = 10**9
    rows = [_row(200101 * month + 1, 2001, "X", 0), _row(200102 * month + 1, 2001, "X", 0)]
    update_fact(spark.createDataFrame(rows, INCIDENTS), 0, econ, store)
    before = store.state()[1]["tables"]["fact_attacks"]["parts"]
    update_fact(spark.createDataFrame([_row(200102 * month + 1, 2001, "Y", 3)], INCIDENTS), 1, econ, store)
    after = store.state()[1]["tables"]["fact_attacks"]["parts"]
    assert before["200101"] == after["200101"] and before["200102"] != after["200102"]
    assert store.read("fact_attacks").count() == 2
