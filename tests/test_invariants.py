"""Whole-pipeline invariants and property checks of the column rules."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskhouse import jobs
from riskhouse.functions import guarded_key, is_calendar_date, risk_score, surrogate_key
from riskhouse.sources.tables import TableStore


def test_row_count_invariants(spark, sf001):
    stg = jobs.stg_attacks(spark, sf001).count()
    assert jobs.fact_attacks(spark, sf001).count() == stg
    assert jobs.dim_narrative(spark, sf001).count() == stg
    trend_total = jobs.yearly_trend(spark, sf001).agg(F.sum("total_attacks")).first()[0]
    located_total = jobs.country_year_counts(spark, sf001).agg(F.sum("attack_count")).first()[0]
    unlocated = jobs.fact_attacks(spark, sf001).where(F.col("location_id").isNull()).count()
    assert trend_total == stg
    assert trend_total - located_total == unlocated
    assert jobs.primary_key_check(spark, sf001).count() == 0
    assert jobs.foreign_key_check(spark, sf001).count() == 0


def test_rerun_changes_nothing(spark, sf0001):
    first = {r.relation: r.row_count for r in jobs.warehouse_refresh(spark, sf0001).collect()}
    store = TableStore.for_source(spark, sf0001, area=jobs.WAREHOUSE)
    fact_before = sorted(map(repr, store.read("fact_attacks").collect()))
    second = {r.relation: r.row_count for r in jobs.warehouse_refresh(spark, sf0001).collect()}
    assert first == second
    assert sorted(map(repr, store.read("fact_attacks").collect())) == fact_before


def test_quarantine_table_is_stored(spark, sf0001):
    listed = jobs.incident_validation(spark, sf0001)
    stored = TableStore.for_source(spark, sf0001, area="incident_validation").read(jobs.QUARANTINE_TABLE)
    assert listed.count() == stored.count() > 0


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 2400), st.integers(-1, 14), st.integers(-1, 33)),
        min_size=50,
        max_size=300,
    )
)
def test_calendar_check_agrees_with_python(spark, triples):
    df = spark.createDataFrame(triples, "y bigint, m bigint, d bigint")
    got = {tuple(r[:3]): r[3] for r in df.select("y", "m", "d", is_calendar_date("y", "m", "d")).collect()}
    for (y, m, d), ok in got.items():
        expected = 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1]
        assert bool(ok) == expected, (y, m, d)
        if expected:
            dt.date(y, m, d)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False)), min_size=20, max_size=200))
def test_risk_score_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    for p, score in df.select("p", risk_score("p")).collect():
        if p is None:
            assert score is None
        elif p > 50:
            assert score == 100.0
        else:
            assert score == round(min(max(p, 0.0), 100.0), 2) or abs(score - min(max(p, 0.0), 100.0)) <= 0.005 + 1e-9


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=5)), st.one_of(st.none(), st.integers(-5, 5))), min_size=10, max_size=100))
def test_keys_never_null_and_guarded_keys_null_on_null_parts(spark, rows):
    df = spark.createDataFrame(rows, "a string, b bigint")
    out = df.select("a", "b", surrogate_key("a", "b").alias("k"), guarded_key("a", "b").alias("g")).collect()
    for a, b, k, g in out:
        assert k is not None and len(k) == 32
        assert (g is None) == (a is None or b is None)
        if g is not None:
            assert g == k
