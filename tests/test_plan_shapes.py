"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from riskhouse import jobs
from riskhouse.operators import features as feats
from riskhouse.operators import forecast as fc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_uses_a_partial_per_event_limit(spark, sf0001):
    plan = _plan(jobs.stg_attacks(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_mart_scans_only_the_columns_it_uses_and_shuffles_incidents_once(spark, sf0001):
    plan = _plan(jobs.mart_risk_analysis(spark, sf0001))
    incident_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "eventid" in line]
    assert len(incident_scans) == 1
    assert "summary" not in incident_scans[0] and "provstate" not in incident_scans[0]
    assert plan.count("hashpartitioning(eventid") == 1


def test_fact_keys_need_no_dimension_joins(spark, sf0001):
    plan = _plan(jobs.fact_attacks(spark, sf0001))
    assert plan.count("hashpartitioning(eventid") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fits_run_behind_a_fixed_count_repartition(spark, sf0001):
    split = feats.modelling_frame(jobs.modelling_series(spark, sf0001), feats.FORECAST_MIN_YEARS)
    plan = _plan(fc.holdout_predictions(split))
    assert "REPARTITION_BY_NUM" in plan
    assert plan.count("Exchange") == 1
