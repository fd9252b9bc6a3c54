"""Landed CSV deliveries, the upsert of new versions, and the index feed flatten."""

from __future__ import annotations

import csv
import io
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskhouse import jobs
from riskhouse.sources.incident_files import DELIVERY_COLUMNS, NULL_TOKENS, incident_objects, parse_deliveries
from riskhouse.sources.price_feed import flatten_fetches
from riskhouse.sources.tables import TableStore


def _brute_force_rows(objects_pdf):
    """Parse every incident CSV object with Python's csv module, field by field."""
    out = []
    for key, modified, content in zip(objects_pdf.object_key, objects_pdf.last_modified, objects_pdf.content):
        if not (key.startswith("incidents/") and key.endswith(".csv")):
            continue
        text = bytes(content).decode("latin-1")
        reader = csv.reader(io.StringIO(text, newline=""))
        rows = list(reader)
        if not rows:
            continue
        header = rows[0]
        for record in rows[1:]:
            fields = dict(zip(header, record))
            parsed = []
            for name, dtype in DELIVERY_COLUMNS:
                value = fields.get(name)
                if value is None or value in NULL_TOKENS:
                    parsed.append(None)
                elif dtype.typeName() == "long":
                    parsed.append(int(float(value)) if not value.lstrip("+-").isdigit() else int(value))
                elif dtype.typeName() == "double":
                    parsed.append(float(value))
                else:
                    parsed.append(value)
            out.append(tuple(parsed) + (key,))
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_incident_file_load_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    objects = pd.read_parquet(os.path.join(folder, "incident_files.parquet"))
    want = sorted(_brute_force_rows(objects), key=repr)
    got_df = jobs.incident_file_load(spark, folder)
    names = [n for n, _ in DELIVERY_COLUMNS] + ["source_key"]
    got = sorted((tuple(r) for r in got_df.select(*names).collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_incident_file_load_rerun_does_not_duplicate(spark, sf0001):
    first = jobs.incident_file_load(spark, sf0001).count()
    second = jobs.incident_file_load(spark, sf0001).count()
    store = TableStore.for_source(spark, sf0001, area="incident_file_load")
    assert first == second == store.read(jobs.DELIVERY_TABLE).count()


def test_ingested_at_is_upload_time(spark, sf0001):
    objects = spark.read.parquet(os.path.join(sf0001, "incident_files.parquet"))
    rows = parse_deliveries(objects).join(
        objects.select(F.col("object_key").alias("source_key"), "last_modified"), "source_key"
    )
    assert rows.where(F.col("ingested_at") != F.col("last_modified")).count() == 0


def test_parse_handles_quotes_crlf_latin1_and_extra_columns(spark):
    # Made-up delivery: CRLF line ends, a quoted line break, a doubled quote,
    # a Latin-1 city, an unused column and missing-value tokens.
    text = (
        'eventid,iyear,imonth,iday,extended,country_txt,region_txt,provstate,city,latitude,longitude,'
        'success,attacktype1_txt,targtype1_txt,gname,nperps,weaptype1_txt,nkill,nwound,summary,dbsource\r\n'
        '11,2020,1,2,0,Colombia,South America,NA,Bogot\xe1,4.6,-74.1,1,Armed Attack,Police,,-99.0,'
        'Firearms,3.0,n/a,"He said ""stop""\r\nthen left",X\r\n'
        '12,2020,1,3,1,Peru,South America, Lima ,NULL,NULL,NULL,0,Bombing,Business,G,1,#N/A,0,2,,Y\r\n'
    ).encode("latin-1")
    objects = spark.createDataFrame(
        [("incidents/2020/01/batch-1.csv", pd.Timestamp("2020-01-05", tz="UTC").to_pydatetime(), len(text), text),
         ("incidents/2020/01/_SUCCESS-1", pd.Timestamp("2020-01-05", tz="UTC").to_pydatetime(), 0, b""),
         ("notes/readme.txt", pd.Timestamp("2020-01-05", tz="UTC").to_pydatetime(), 3, b"abc")],
        "object_key string, last_modified timestamp, size_bytes bigint, content binary",
    )
    rows = {r.eventid: r for r in parse_deliveries(objects).collect()}
    assert set(rows) == {11, 12}
    a, b = rows[11], rows[12]
    assert a.city == "Bogotá" and a.provstate is None and a.gname is None and a.nwound is None
    assert a.summary == 'He said "stop"\r\nthen left'
    assert a.nkill == 3.0 and a.nperps == -99.0 and a.extended == 0
    assert b.provstate == " Lima " and b.city is None and b.latitude is None and b.weaptype1_txt is None
    assert b.summary is None and b.nperps == 1.0


def test_incident_upsert_keeps_newest_version(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "incidents.parquet"))
    merged = jobs.incident_upsert(spark, sf0001)
    deliveries = TableStore.for_source(spark, sf0001, area="incident_upsert").read(jobs.DELIVERY_TABLE)
    assert merged.columns == raw.columns
    union = raw.select(*raw.columns).unionByName(deliveries.select(*raw.columns))
    newest = union.groupBy("eventid").agg(F.max("ingested_at").alias("ingested_at"))
    assert merged.count() == newest.count() == merged.select("eventid").distinct().count()
    assert merged.join(newest, ["eventid", "ingested_at"], "left_anti").count() == 0
    again = jobs.merge_incidents(merged, deliveries)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_flatten_fixture_document(spark):
    # Made-up feed document with periods out of order and a trailing array element.
    body = json.dumps(
        {
            "dataSets": [
                {
                    "series": {
                        "0:0:0": {"observations": {"0": [99.5, 0], "1": [None]}},
                        "1:0:0": {"observations": {"1": [101, 0, None]}},
                        "2:0:0": {"observations": {}},
                    }
                }
            ],
            "structure": {
                "dimensions": {
                    "series": [{"values": [{"id": "KOR", "name": "Korea"}, {"id": "FRA", "name": "France"},
                                           {"id": "X", "name": "Nowhere"}]}],
                    "observation": [{"values": [{"id": "1971-Q2"}, {"id": "1971-Q1"}]}],
                }
            },
        }
    )
    fetch = spark.createDataFrame([(1, body)], "fetch_id bigint, body string")
    got = {tuple(r) for r in flatten_fetches(fetch).collect()}
    assert got == {("Korea", "1971-Q2", 99.5, 1971), ("Korea", "1971-Q1", None, 1971), ("France", "1971-Q1", 101.0, 1971)}


def test_price_feed_load_writes_table_and_csv(spark, sf0001):
    rows = jobs.price_feed_load(spark, sf0001)
    store = TableStore.for_source(spark, sf0001, area="price_feed_load")
    exported = spark.read.option("header", True).schema(rows.schema).csv(store.path(jobs.INDEX_EXPORT))
    assert exported.exceptAll(rows).count() == 0 and rows.exceptAll(exported).count() == 0


def test_price_feed_load_fails_without_success(spark):
    failed = spark.createDataFrame(
        [(1, pd.Timestamp("2021-01-01", tz="UTC").to_pydatetime(), 503, None)],
        "fetch_id bigint, fetched_at timestamp, status_code int, body string",
    )
    with pytest.raises(ValueError):
        jobs.load_price_index(failed, TableStore(spark, "/tmp/unused-store"))


def test_incremental_load_ends_like_one_merge(spark, sf0001):
    first = jobs.incremental_load(spark, sf0001).orderBy("quarter").collect()
    store = TableStore.for_source(spark, sf0001, area="incremental_load")
    stored, whole = store.read(jobs.MERGED_INCIDENTS_TABLE), jobs.incident_upsert(spark, sf0001)
    key = ["eventid", "ingested_at"]
    assert stored.select(key).exceptAll(whole.select(key)).count() == 0 and stored.count() == whole.count()
    assert first[-1].stored_events == stored.count() and sum(r.new_events for r in first) > 0
    assert sum(r.files for r in first) == incident_objects(jobs._raw(spark, sf0001).incident_files).count()
    assert store.read("fact_attacks").count() > 0
    assert jobs.incremental_load(spark, sf0001).orderBy("quarter").collect() == first


def test_one_object_is_parsed_in_pieces(spark):
    """A made-up delivery with line breaks, quotes and the header's own text inside its fields."""
    summaries = ["plain", 'said ""no""', "two\nlines", 'a ""quoted\n\nbreak"", eventid', "", "x" * 300, "last\n"]
    lines = ["eventid,summary,iyear"] + [f'{i},"{summaries[i % 7]}",{1990 + i % 9}' for i in range(60)]
    for ending, closing in (("\n", ""), ("\r\n", "\r\n")):
        body = ending.join(lines).encode("latin-1") + closing.encode()
        day = pd.Timestamp("2024-01-01").to_pydatetime()
        rows = [("incidents/a.csv", day, body), ("incidents/empty.csv", day, b""), ("incidents/header.csv", day, b"eventid,summary\n"), ("incidents/none.csv", day, None)]
        objects = spark.createDataFrame(rows, "object_key string, last_modified timestamp, content binary")
        whole = sorted((r.eventid, r.summary or "", r.iyear) for r in parse_deliveries(objects).collect())
        assert [r[0] for r in whole] == list(range(60)) and whole[3][1] == 'a "quoted\n\nbreak", eventid'
        for piece_bytes in (50, 1000):
            assert sorted((r.eventid, r.summary or "", r.iyear) for r in parse_deliveries(objects, piece_bytes).collect()) == whole
