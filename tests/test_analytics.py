"""Incident, feed and task-run analytics: reference SQL where it exists, error bounds otherwise."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskhouse import jobs
from riskhouse.operators import incidents, operations
from riskhouse.sources import price_feed
from tests.oracle import assert_matches

CASES = [
    ("price_feed_load", price_feed.RAW_INDEX_SQL),
    ("price_feed_revisions", price_feed.PRICE_FEED_REVISIONS_SQL),
    ("task_failure_summary", operations.TASK_FAILURE_SUMMARY_SQL),
    ("late_arrival_report", incidents.LATE_ARRIVAL_REPORT_SQL),
    ("incident_corrections", incidents.INCIDENT_CORRECTIONS_SQL),
    ("country_name_reconciliation", incidents.COUNTRY_NAME_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, folder), sql, folder)


def _rank_ok(values, q, got):
    """``got`` is a value present whose rank is within 0.01 n of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_task_duration_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    runs = spark.read.parquet(f"{folder}/task_runs.parquet").where("duration_seconds IS NOT NULL")
    groups = {}
    for r in runs.select("dag_id", "task_id", "duration_seconds").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    out = jobs.task_duration_quantiles(spark, folder).collect()
    assert len(out) == len(groups)
    for row in out:
        values = groups[(row.dag_id, row.task_id)]
        assert row.runs == len(values)
        assert _rank_ok(values, 0.5, row.p50_seconds)
        assert _rank_ok(values, 0.95, row.p95_seconds)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_casualty_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    stg = jobs.stg_attacks(spark, folder)
    groups = {}
    for r in stg.select("country_name", (F.col("killed") + F.col("wounded")).alias("c")).collect():
        groups.setdefault(r[0], []).append(r[1])
    out = jobs.casualty_quantiles(spark, folder).collect()
    assert len(out) == len(groups)
    for row in out:
        values = groups[row.country_name]
        assert row.incidents == len(values)
        assert _rank_ok(values, 0.5, row.p50_casualties)
        assert _rank_ok(values, 0.9, row.p90_casualties)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_group_count_estimate_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    stg = jobs.stg_attacks(spark, folder)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in stg.groupBy("country_name", "year")
        .agg(
            F.count(F.lit(1)),
            F.countDistinct(F.when(F.col("group_name") != "Unknown", F.col("group_name"))),
        )
        .collect()
    }
    out = jobs.group_count_estimate(spark, folder).collect()
    assert len(out) == len(exact)
    for row in out:
        n, groups = exact[(row.country_name, row.year)]
        assert row.incidents == n
        assert abs(row.groups - groups) <= max(1, 0.05 * groups)
        if groups == 0:
            assert row.groups == 0


def test_incident_validation_reasons_on_built_rows(spark):
    # Made-up raw rows covering each quarantine reason once.
    rows = [
        (1, 2001, 2, 29, 10.0, 20.0, "2020-01-01 00:00:00"),  # 2001 is not a leap year
        (2, 1900, 1, 1, 10.0, 20.0, "2020-01-01 00:00:00"),
        (3, 2000, 13, 0, 95.0, 20.0, "2020-01-01 00:00:00"),
        (4, 2000, 2, 29, None, 20.0, "2020-01-01 00:00:00"),  # 2000 is a leap year
        (5, 2000, 1, 1, 1.0, 1.0, "2020-01-01 00:00:00"),
        (5, 2000, 1, 1, 1.0, 1.0, "2020-01-01 00:00:00"),
        (5, 2000, 1, 1, 1.0, 1.0, "2021-01-01 00:00:00"),
        (6, 2000, 0, 31, 1.0, 1.0, "2020-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(
        rows, "eventid bigint, iyear bigint, imonth bigint, iday bigint, latitude double, longitude double, ts string"
    ).withColumn("ingested_at", F.to_timestamp("ts"))
    got = {(r.eventid, r.reason, r.copies) for r in incidents_validation(df).collect()}
    assert got == {
        (1, "impossible_date", 1),
        (2, "year_out_of_range", 1),
        (3, "impossible_date", 1),
        (3, "coordinates_out_of_range", 1),
        (4, "half_located", 1),
        (5, "repeated_event", 2),
        (5, "repeated_event", 1),
    }


def incidents_validation(df):
    from riskhouse.operators.quality import incident_validation

    return incident_validation(df)
