"""Series features, scoring rules and the per-country tree ensembles."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskhouse import jobs
from riskhouse.functions import investment_signal, risk_score
from riskhouse.operators import features as feats
from riskhouse.operators import forecast as fc
from riskhouse.operators import trees
from riskhouse.sources.tables import TableStore
from tests import plain_trees

# A made-up yearly series with a gap (2006-2007 missing).
YEARS = [2000, 2001, 2002, 2003, 2004, 2005, 2008, 2009, 2010, 2011, 2012, 2013, 2014]
COUNTS = [1, 2, 4, 8, 16, 3, 5, 7, 9, 11, 6, 2, 10]


@pytest.fixture()
def series(spark):
    return spark.createDataFrame(
        [("Testland", y, c) for y, c in zip(YEARS, COUNTS)], "country_name string, year bigint, attack_count bigint"
    )


def test_feature_rows_on_a_gapped_series(series):
    rows = {r.year: r for r in feats.training_frame(series).collect()}
    assert len(rows) == 10
    first, gap, last = rows[2003], rows[2008], rows[2014]
    assert (first.attacks_lag1, first.attacks_lag2, first.attacks_lag3) == (4, 2, 1)
    assert first.mean_3y == pytest.approx(4.666667, abs=1e-6)
    assert first.std_3y == pytest.approx(3.055050, abs=1e-6)
    assert first.trend_1y == 2 and first.year_scaled == pytest.approx(3 / 14)
    assert (gap.attacks_lag1, gap.attacks_lag2, gap.attacks_lag3, gap.trend_1y) == (3, 16, 8, -13)
    assert gap.mean_3y == pytest.approx(8) and gap.std_3y == pytest.approx(7)
    assert (last.attacks_lag1, last.attacks_lag2, last.attacks_lag3) == (2, 6, 11)
    assert last.year_scaled == 1 and last.label == pytest.approx(math.log(11))


def test_split_and_next_year(series):
    split = {r.year: r.is_train for r in feats.modelling_frame(series, 13).collect()}
    assert [y for y, t in sorted(split.items()) if not t] == [2013, 2014]
    (ahead,) = feats.next_year_features(series, 13).collect()
    assert ahead.year == 2015 and (ahead.attacks_lag1, ahead.attacks_lag2, ahead.attacks_lag3) == (10, 2, 6)
    assert ahead.mean_3y == pytest.approx(6) and ahead.std_3y == pytest.approx(3.265986, abs=1e-6)
    assert ahead.trend_1y == 8 and ahead.year_scaled == pytest.approx(15 / 14)


@pytest.mark.parametrize("keep,evaluated,forecast", [(13, True, True), (12, True, False), (10, True, False), (9, False, False)])
def test_history_gates(series, keep, evaluated, forecast):
    cut = series.orderBy("year").limit(keep)
    assert (feats.modelling_frame(cut, 10).count() > 0) == evaluated
    assert (feats.next_year_features(cut, 13).count() > 0) == forecast


def _preds(spark, rows):
    return spark.createDataFrame(rows, "country_name string, year bigint, model string, actual double, predicted double")


def test_scores_on_fixed_predictions(spark):
    preds = _preds(
        spark,
        [
            ("A", 1, "XGBoost", 2.0, 3.0),
            ("A", 2, "XGBoost", 10.0, 8.0),
            ("B", 1, "XGBoost", 1.0, 9.0),
            ("B", 2, "XGBoost", 1.0, 9.0),
            ("C", 1, "XGBoost", 4.0, 4.0),
            ("C", 2, "XGBoost", 4.0, 4.0),
            ("D", 1, "XGBoost", 4.0, 4.0),
            ("D", 2, "XGBoost", 4.0, 5.0),
        ],
    )
    acc = {r.country_name: r.accuracy for r in fc.holdout_accuracy(preds).collect()}
    assert acc["A"] == pytest.approx(74.242424, abs=1e-6) and acc["B"] == 0
    metrics = {r.Country: r for r in fc.regression_metrics(preds).collect()}
    a = metrics["A"]
    assert (a.MAE, a.RMSE, a.R2) == (pytest.approx(1.5), pytest.approx(1.581139, abs=1e-6), pytest.approx(0.84375))
    assert metrics["C"].R2 == 1.0 and metrics["D"].R2 == 0.0


def test_winner_ties_go_to_boosted_trees(spark):
    acc = spark.createDataFrame(
        [("A", "XGBoost", 0.0), ("A", "Random Forest", 0.0), ("B", "XGBoost", 50.0), ("B", "Random Forest", 60.0)],
        "country_name string, model string, accuracy double",
    )
    got = {r.country_name: (r.model_used, r.winner_accuracy) for r in fc.select_winner(acc).collect()}
    assert got == {"A": ("XGBoost", 0.0), "B": ("Random Forest", 60.0)}


def test_risk_score_and_signal_rules(spark):
    df = spark.createDataFrame([(-0.3,), (12.3,), (50.0,), (50.001,), (400.0,)], "p double")
    assert [r[0] for r in df.select(risk_score("p")).collect()] == [0.0, 12.3, 50.0, 100.0, 100.0]
    sig = spark.createDataFrame(
        [(4, 100.5), (5, 100.5), (50, 100.5), (51, 100.5), (1, 100.0), (99, None)], "a bigint, p double"
    )
    assert [r[0] for r in sig.select(investment_signal("a", "p")).collect()] == [
        "Safe Haven (Growth)",
        "Neutral",
        "Neutral",
        "High Risk (Bubble)",
        "Neutral",
        "Neutral",
    ]


def test_learners_on_constant_and_step_series():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(16, 7))
    constant, step = np.full(16, math.log1p(7.0)), np.where(X[:, 2] > 0, 3.0, 0.5)
    series = [trees.Series(X, constant, X), trees.Series(X, step, X)]
    for flat, stepped in (trees.boosted_predictions(series), trees.forest_predictions(series)):
        assert np.allclose(np.expm1(flat), 7.0)
        assert np.mean(np.abs(stepped - step)) < 0.3
    assert stepped.min() >= step.min() - 1e-12 and stepped.max() <= step.max() + 1e-12


@pytest.mark.parametrize("at_once", [1_000, 400_000])
def test_series_fitted_together_equal_series_fitted_alone(monkeypatch, at_once):
    """Made-up series of all lengths, with tied values, against trees grown node by node."""
    monkeypatch.setattr(trees, "CELLS_AT_ONCE", at_once)
    rng = np.random.default_rng(8)
    series = []
    for n in [1, 2, 3, 5, 8, 13, 21, 34, 47, 47]:
        X = np.round(rng.normal(size=(n, 7)) * 4)
        series.append(trees.Series(X, np.log1p(rng.poisson(6, n)), rng.normal(size=(1 + n % 3, 7)) * 4))
    samples = {"row_sample": 0.7, "column_sample": 0.7}, {"row_sample": 1.0, "column_sample": 1.0}
    for sample in samples:
        for s, got in zip(series, trees.boosted_predictions(series, n_trees=120, **sample), strict=True):
            assert got == pytest.approx(plain_trees.boosted_trees(s.X, s.y, n_trees=120, **sample).predict(s.ahead), rel=1e-9)
    for s, got in zip(series, trees.forest_predictions(series, n_trees=40), strict=True):
        assert got == pytest.approx(plain_trees.random_forest(s.X, s.y, n_trees=40).predict(s.ahead), rel=1e-9)


def test_holdout_predictions_do_not_depend_on_partitioning(spark, sf0001):
    from riskhouse import jobs

    counts = jobs.country_year_counts(spark, sf0001).cache()
    light = fc.BoostedSettings(n_trees=40)
    small_forest = fc.ForestSettings(n_trees=20)
    runs = []
    for parts in (1, 5):
        split = feats.modelling_frame(counts.repartition(parts), 13)
        runs.append(
            sorted(tuple(r) for r in fc.holdout_predictions(split, boosted=light, forest=small_forest).collect())
        )
    assert runs[0] == runs[1] and len(runs[0]) > 0
    for row in runs[0]:
        assert math.isfinite(row[4]) and row[4] > -1


def test_missing_forecast_table_reads_as_empty(spark):
    from riskhouse import jobs

    folder = tempfile.mkdtemp(prefix="riskhouse-empty-")
    assert jobs.ranked_predictions(spark, folder).count() == 0
    assert jobs.safest_country(spark, folder).collect()[0].country_name == "N/A"
    board = jobs.model_scoreboard(spark, folder).collect()[0]
    assert (board.countries, board.avg_xgb_accuracy, board.accuracy_gap) == (0, 0.0, 0.0)


def test_forest_predictions_stay_within_train_counts(spark, sf0001):
    from riskhouse import jobs

    split = feats.modelling_frame(jobs.country_year_counts(spark, sf0001), 13)
    preds = fc.holdout_predictions(split, models=(fc.FOREST,), forest=fc.ForestSettings(n_trees=30))
    bounds = (
        split.where(F.col("is_train"))
        .groupBy("country_name")
        .agg(F.min("annual_attacks").alias("lo"), F.max("annual_attacks").alias("hi"))
    )
    out = preds.join(bounds, "country_name")
    assert out.count() > 0
    assert out.where((F.col("predicted") < F.col("lo") - 1e-9) | (F.col("predicted") > F.col("hi") + 1e-9)).count() == 0


def test_no_eligible_country_keeps_stored_predictions(spark, series):
    from riskhouse import jobs
    from riskhouse.sources.tables import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="riskhouse-preds-"))
    kept = spark.createDataFrame([("Old", 2020, 1.0, 1.0, 50.0, 40.0, 50.0, "XGBoost")], jobs._raw(spark, "/").risk_forecasts.schema)
    store.write(kept, "predictions")
    short = series.orderBy("year").limit(12)
    assert jobs.forecast_from_series(short, store).count() == 0
    assert store.read("predictions").collect()[0].country_name == "Old"


# Fewer trees than in production, so that a test's many fits stay short.
FEW_BOOSTED = fc.BoostedSettings(n_trees=400, learning_rate=0.05)
FEW_FOREST = fc.ForestSettings(n_trees=20)


def _backtest(spark, folder, rows):
    counts = spark.createDataFrame(rows, "country_name string, year bigint, attack_count bigint")
    store = TableStore(spark, str(folder))
    found = jobs.backtest_series(counts, store, boosted=FEW_BOOSTED, forest=FEW_FOREST).collect()
    return {(r.country_name, r.prediction_year): r for r in found}


def test_backtest_forecasts_from_earlier_years_only(spark, tmp_path):
    # Made-up countries: one constant with a gap before its last year, one varying, one too short.
    flat = [("Flat Land", y, 20) for y in [*range(2000, 2014), 2017]]
    varied = [("Testland", 2000 + i, c) for i, c in enumerate([*COUNTS, 12, 40])]
    short = [("Shortland", y, 5) for y in range(2000, 2013)]
    first = _backtest(spark, tmp_path / "first", flat + varied + short)
    assert set(first) == {("Flat Land", 2013), ("Flat Land", 2017), ("Testland", 2013), ("Testland", 2014)}
    for year in (2013, 2017):
        assert first["Flat Land", year].predicted_attacks == pytest.approx(20, rel=0.05)
    for row in first.values():
        assert row.absolute_error == pytest.approx(abs(row.actual_attacks - row.predicted_attacks))
    # Later counts, other countries and the order of rows don't reach a forecast.
    changed = _backtest(spark, tmp_path / "second", [*varied[:13][::-1], ("Testland", 2013, 900), ("Testland", 2014, 1)])
    assert changed["Testland", 2013].predicted_attacks == first["Testland", 2013].predicted_attacks
    assert changed["Testland", 2013].actual_attacks == 900


def test_evaluation_stores_detail_and_summary(spark, tmp_path):
    # Made-up countries: a constant one, which both models meet, and a varying one.
    rows = [("Flat Land", y, 20) for y in range(2000, 2013)] + [("Testland", y, c) for y, c in zip(YEARS, COUNTS)]
    counts = spark.createDataFrame(rows, "country_name string, year bigint, attack_count bigint")
    store = TableStore(spark, str(tmp_path))
    summary = {r.Model: r for r in jobs.evaluate_series(counts, store).collect()}
    detail = {(r.Country, r.Model): r for r in store.read("model_evaluation_detail").collect()}
    assert set(summary) == {"XGBoost", "Random Forest"} and len(detail) == 4
    for model, row in summary.items():
        flat, varied = detail["Flat Land", model], detail["Testland", model]
        assert flat.MAE == pytest.approx(0, abs=1e-6) and varied.MAE > 0
        assert row.MAE == pytest.approx((flat.MAE + varied.MAE) / 2) and row.RMSE == pytest.approx((flat.RMSE + varied.RMSE) / 2)
    exported = spark.read.option("header", True).csv(store.path("reports", "model_evaluation_summary"))
    assert {r.Model for r in exported.collect()} == set(summary)
