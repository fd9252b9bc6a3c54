"""Per-country incident forecasts: holdout scoring, model choice, refit and forecast.

Many tiny models rather than one big one: every country is a series of at most a few
dozen yearly rows.  Spark gathers each (already aggregated) series into one row and spreads
these over tasks; a task fits all series of an Arrow batch together.  Everything around the
fits (accuracy, winner choice, metrics, scores, rounding) is plain Spark aggregation.

The two model families are labelled ``XGBoost`` (boosted trees) and
``Random Forest`` (bagged trees), the names reports filter on; the learners are
this package's own (:mod:`riskhouse.operators.trees`).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskhouse.functions import risk_score
from riskhouse.functions.tasks import ship_with_tasks
from riskhouse.operators.features import FEATURES
from riskhouse.operators.reports import FOREST, XGB
from riskhouse.operators import trees
from riskhouse.operators.trees import Series, boosted_predictions, forest_predictions


@dataclass(frozen=True)
class BoostedSettings:
    n_trees: int = 1000
    learning_rate: float = 0.01
    max_depth: int = 3
    row_sample: float = 0.7
    column_sample: float = 0.7
    seed: int = 42


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 500
    max_depth: int = 5
    min_rows_per_leaf: int = 2
    seed: int = 42


FORECAST_BOOSTED = BoostedSettings()
# The evaluation report's booster samples neither rows nor columns.
EVALUATION_BOOSTED = replace(FORECAST_BOOSTED, row_sample=1.0, column_sample=1.0)
FOREST_DEFAULT = ForestSettings()


def _predictions(model: str, series: list[Series], boosted: BoostedSettings, forest: ForestSettings) -> list[np.ndarray]:
    """Predicted counts for the rows ahead of each series: ``exp(v) - 1`` of the model's output."""
    fit, settings = (boosted_predictions, boosted) if model == XGB else (forest_predictions, forest)
    return [np.expm1(p) for p in fit(series, **asdict(settings))]


HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("forecast", T.DoubleType()),
    ]
)


ship_with_tasks(trees, sys.modules[__name__])


def fitting_partitions(spark: SparkSession, per_core: int = 2) -> int:
    """Partitions for the grouped fits: a few per core, so uneven countries still balance."""
    return max(1, per_core * spark.sparkContext.defaultParallelism)


def spread_by_country(series: DataFrame) -> DataFrame:
    """Hash-partition a country series into the fitting tasks.

    Done before the feature windows, this one shuffle serves the windows and the
    grouped fits alike.  A fixed-count repartition is never merged by adaptive
    execution, so the fits stay spread even though the rows are few.
    """
    return series.repartition(fitting_partitions(series.sparkSession), "country_name")


def holdout_predictions(
    split_rows: DataFrame,
    models: tuple[str, ...] = (XGB, FOREST),
    boosted: BoostedSettings = FORECAST_BOOSTED,
    forest: ForestSettings = FOREST_DEFAULT,
) -> DataFrame:
    """Fit each model on a country's train rows and predict its test rows.

    ``split_rows`` are feature rows with ``label``, ``annual_attacks`` and
    ``is_train``.  Output: country_name, year, model, actual and predicted, the
    model output mapped back to counts by ``exp(v) - 1``.
    """

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            series = []
            for row in frame.itertuples():
                X, train = np.stack(row.x), row.is_train.astype(bool)
                series.append(Series(X[train], row.label[train], X[~train]))
            test = [~row.is_train.astype(bool) for row in frame.itertuples()]
            for model in models:
                predicted = _predictions(model, series, boosted, forest)
                yield pd.DataFrame({
                    "country_name": np.repeat(frame["country_name"].to_numpy(), [len(p) for p in predicted]),
                    "year": np.concatenate([years[t] for years, t in zip(frame["year"], test)]),
                    "model": model,
                    "actual": np.concatenate([counts[t] for counts, t in zip(frame["actual"], test)]).astype(np.float64),
                    "predicted": np.concatenate(predicted),
                })

    rows = _series_rows(split_rows, F.col("annual_attacks").cast("double").alias("actual"), "is_train")
    both = F.exists("is_train", lambda t: t) & F.exists("is_train", lambda t: ~t)
    return rows.where(both).mapInPandas(fit, HOLDOUT_SCHEMA)


def _series_rows(rows: DataFrame, *fields: Column | str) -> DataFrame:
    """One row per country: its years in order, their features (``x``), labels and further fields, as arrays."""
    x = F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("x")
    yearly = rows.select("country_name", F.struct(F.col("year").cast("long").alias("year"), x, F.col("label").cast("double").alias("label"), *fields).alias("row"))
    gathered = yearly.groupBy("country_name").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    names = yearly.schema["row"].dataType.names
    return gathered.select("country_name", *[F.col(f"rows.{n}").alias(n) for n in names]).repartition(
        fitting_partitions(rows.sparkSession), "country_name"  # no shuffle where the series are spread by country already
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """``max(0, 100 - 100 * mean(|y - p| / (y + 1)))`` per country and model."""
    err = F.abs(F.col("actual") - F.col("predicted")) / (F.col("actual") + 1)
    return predictions.groupBy("country_name", "model").agg(
        F.greatest(F.lit(0.0), 100 - 100 * F.avg(err)).alias("accuracy")
    )


def select_winner(accuracy: DataFrame) -> DataFrame:
    """The model with the higher unrounded accuracy; ties go to the boosted trees."""
    per_country = accuracy.groupBy("country_name").agg(
        F.max(F.when(F.col("model") == XGB, F.col("accuracy"))).alias("xgb_accuracy"),
        F.max(F.when(F.col("model") == FOREST, F.col("accuracy"))).alias("rf_accuracy"),
    )
    xgb_wins = F.col("xgb_accuracy") >= F.col("rf_accuracy")
    return per_country.select(
        "country_name",
        F.when(xgb_wins, F.lit(XGB)).otherwise(F.lit(FOREST)).alias("model_used"),
        "xgb_accuracy",
        "rf_accuracy",
        F.when(xgb_wins, F.col("xgb_accuracy")).otherwise(F.col("rf_accuracy")).alias("winner_accuracy"),
    )


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """MAE, RMSE and R-squared per country and model on the count scale.

    R-squared on a constant test series is 1 for a perfect fit and 0 otherwise.
    """
    e = F.col("actual") - F.col("predicted")
    stats = predictions.groupBy("country_name", "model").agg(
        F.avg(F.abs(e)).alias("MAE"),
        F.sqrt(F.avg(e * e)).alias("RMSE"),
        F.sum(e * e).alias("_sse"),
        (F.count(F.lit(1)) * F.var_pop("actual")).alias("_sst"),
        F.min("actual").alias("_lo"),
        F.max("actual").alias("_hi"),
        F.max(F.abs(e)).alias("_worst"),
    )
    r2 = F.when(
        F.col("_lo") == F.col("_hi"), F.when(F.col("_worst") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    ).otherwise(1 - F.col("_sse") / F.col("_sst"))
    return stats.select(
        F.col("country_name").alias("Country"),
        F.col("model").alias("Model"),
        "MAE",
        "RMSE",
        r2.alias("R2"),
    )


def evaluation_summary(metrics: DataFrame) -> DataFrame:
    """Unweighted mean of the per-country metrics, per model."""
    return metrics.groupBy("Model").agg(
        F.avg("MAE").alias("MAE"), F.avg("RMSE").alias("RMSE"), F.avg("R2").alias("R2")
    )


def winner_forecasts(
    training_rows: DataFrame,
    next_rows: DataFrame,
    winners: DataFrame,
    boosted: BoostedSettings = FORECAST_BOOSTED,
    forest: ForestSettings = FOREST_DEFAULT,
) -> DataFrame:
    """Refit each country's winning model on all its feature rows and forecast the next year.

    ``training_rows`` carry the features and label, ``next_rows`` the next-year
    features, ``winners`` the model_used per country.  Output: country_name and
    the forecast count, ``exp(v) - 1``, unrounded.
    """

    def refit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for model, chosen in frame.groupby("model_used"):
                series = [Series(np.stack(row.x), row.label, np.array([row.next_x])) for row in chosen.itertuples()]
                forecasts = np.concatenate(_predictions(model, series, boosted, forest))
                yield pd.DataFrame({"country_name": chosen["country_name"], "forecast": forecasts})

    ahead = next_rows.select("country_name", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("next_x"))
    asked = ahead.join(winners.select("country_name", "model_used"), "country_name")
    rows = _series_rows(training_rows).join(asked, "country_name")
    return rows.repartition(fitting_partitions(training_rows.sparkSession), "country_name").mapInPandas(refit, FORECAST_SCHEMA)


def risk_predictions(winners: DataFrame, forecasts: DataFrame, next_rows: DataFrame) -> DataFrame:
    """The published forecast: rounded forecast, risk score and rounded accuracies."""
    return (
        winners.join(forecasts, "country_name")
        .join(next_rows.select("country_name", F.col("year").alias("prediction_year")), "country_name")
        .select(
            "country_name",
            F.col("prediction_year").cast("bigint"),
            F.round("forecast", 2).alias("predicted_attacks"),
            risk_score("forecast").alias("risk_score"),
            F.round("xgb_accuracy", 2).alias("xgb_accuracy"),
            F.round("rf_accuracy", 2).alias("rf_accuracy"),
            F.round("winner_accuracy", 2).alias("winner_accuracy"),
            "model_used",
        )
    )


def replay_series(counts: DataFrame, min_years: int) -> DataFrame:
    """A series per country and observed year, holding the country's rows before that year.

    ``country_name`` names the replay (year, blank, country); ``country``,
    ``prediction_year`` and ``actual_attacks`` say what it has to forecast.
    """
    earlier = F.count(F.lit(1)).over(Window.partitionBy("country_name").orderBy("year")) - 1
    targets = counts.withColumn("earlier", earlier).where(F.col("earlier") >= min_years).select(
        F.col("country_name").alias("country"),
        F.col("year").cast("bigint").alias("prediction_year"),
        F.col("attack_count").cast("bigint").alias("actual_attacks"),
    )
    history = counts.select(F.col("country_name").alias("country"), "year", "attack_count")
    return history.join(targets, "country").where("year < prediction_year").select(
        F.concat_ws(" ", "prediction_year", "country").alias("country_name"),
        "year",
        "attack_count",
        "country",
        "prediction_year",
        "actual_attacks",
    )


def forecast_errors(replays: DataFrame, winners: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Forecast (2 decimals), observed count and absolute error of each replay."""
    asked = replays.select("country_name", "country", "prediction_year", "actual_attacks").distinct()
    predicted = F.round("forecast", 2)
    return (
        asked.join(winners.select("country_name", "model_used"), "country_name")
        .join(forecasts, "country_name")
        .select(
            F.col("country").alias("country_name"),
            "prediction_year",
            "actual_attacks",
            predicted.alias("predicted_attacks"),
            F.abs(F.col("actual_attacks") - predicted).alias("absolute_error"),
            "model_used",
        )
    )
