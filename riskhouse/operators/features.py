"""Per-country yearly series features for the incident forecast.

All features come from one window specification, partitioned by country and
ordered by year, so Spark shuffles the (already aggregated) country-year counts
once and computes every lag, rolling statistic and span in the same sorted pass.
Lags count rows, not calendar years: after a gap year the previous row is the last
observed year, and missing years are never filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.functions.sqltext import with_relations

FEATURES = [
    "attacks_lag1",
    "attacks_lag2",
    "attacks_lag3",
    "mean_3y",
    "std_3y",
    "trend_1y",
    "year_scaled",
]

FORECAST_MIN_YEARS = 13
EVALUATION_MIN_YEARS = 10
TRAIN_SHARE_NUM, TRAIN_SHARE_DEN = 4, 5  # first floor(0.8 n) rows train

# Rolling window of the current row and the two before it: the default form,
# which lets the predicted year's own count feed its own features.
CURRENT_AND_TWO_BEFORE = (-2, 0)
# Rolling window of the three rows before the current one: the leak-free form.
THREE_BEFORE = (-3, -1)


def _series_window() -> Window:
    return Window.partitionBy("country_name").orderBy("year")


def _country() -> Window:
    return Window.partitionBy("country_name")


def history_gate(counts: DataFrame, min_years: int = FORECAST_MIN_YEARS) -> DataFrame:
    """Rows of the countries with at least ``min_years`` observed years, unchanged."""
    return (
        counts.withColumn("_years", F.count(F.lit(1)).over(_country()))
        .where(F.col("_years") >= min_years)
        .drop("_years")
    )


def _x() -> F.Column:
    return F.col("attack_count").cast("double")


def lag_features(counts: DataFrame) -> DataFrame:
    """Counts of the 1st, 2nd and 3rd previous rows, and ``trend_1y = lag1 - lag2``."""
    w = _series_window()
    lagged = counts.select(
        "country_name",
        "year",
        F.lag(_x(), 1).over(w).alias("attacks_lag1"),
        F.lag(_x(), 2).over(w).alias("attacks_lag2"),
        F.lag(_x(), 3).over(w).alias("attacks_lag3"),
    )
    return lagged.withColumn("trend_1y", F.col("attacks_lag1") - F.col("attacks_lag2"))


def _rolling(frame: tuple[int, int]) -> list[F.Column]:
    w = _series_window().rowsBetween(*frame)
    full = F.count(_x()).over(w) == (frame[1] - frame[0] + 1)
    return [
        F.when(full, F.avg(_x()).over(w)).alias("mean_3y"),
        F.when(full, F.stddev_samp(_x()).over(w)).alias("std_3y"),
    ]


def rolling_features(counts: DataFrame, frame: tuple[int, int] = CURRENT_AND_TWO_BEFORE) -> DataFrame:
    """Three-row rolling mean and sample deviation; NULL until the frame is full."""
    return counts.select("country_name", "year", *_rolling(frame))


def _year_scaled() -> F.Column:
    first = F.min("year").over(_country())
    last = F.max("year").over(_country())
    return F.try_divide((F.col("year") - first).cast("double"), (last - first).cast("double"))


def year_scaled(counts: DataFrame) -> DataFrame:
    """Position of each year within its country's observed span, in [0, 1]."""
    return counts.select("country_name", "year", _year_scaled().alias("year_scaled"))


def feature_rows(counts: DataFrame, frame: tuple[int, int] = CURRENT_AND_TWO_BEFORE) -> DataFrame:
    """All seven features for every country-year, before incomplete rows are dropped."""
    w = _series_window()
    lag1 = F.lag(_x(), 1).over(w)
    lag2 = F.lag(_x(), 2).over(w)
    return counts.select(
        "country_name",
        "year",
        lag1.alias("attacks_lag1"),
        lag2.alias("attacks_lag2"),
        F.lag(_x(), 3).over(w).alias("attacks_lag3"),
        *_rolling(frame),
        (lag1 - lag2).alias("trend_1y"),
        _year_scaled().alias("year_scaled"),
        _x().alias("annual_attacks"),
    )


def training_frame(counts: DataFrame, frame: tuple[int, int] = CURRENT_AND_TWO_BEFORE) -> DataFrame:
    """Complete feature rows with the label ``ln(1 + annual_attacks)``."""
    return (
        feature_rows(counts, frame)
        .dropna(subset=FEATURES)
        .withColumn("label", F.log1p("annual_attacks"))
        .select("country_name", "year", *FEATURES, "annual_attacks", "label")
    )


def chronological_split(frame_rows: DataFrame) -> DataFrame:
    """Adds ``is_train``: the first floor(0.8 n) feature rows of each country, in year order."""
    n = F.count(F.lit(1)).over(_country())
    rank = F.row_number().over(_series_window())
    return frame_rows.withColumn(
        "is_train", rank <= F.floor(n * TRAIN_SHARE_NUM / TRAIN_SHARE_DEN)
    )


def modelling_frame(counts: DataFrame, min_years: int, frame: tuple[int, int] = CURRENT_AND_TWO_BEFORE) -> DataFrame:
    """Feature rows of the gated countries with their train/test flag."""
    return chronological_split(training_frame(history_gate(counts, min_years), frame))


def next_year_features(
    counts: DataFrame, min_years: int = FORECAST_MIN_YEARS, forecast_year: str = "year + 1"
) -> DataFrame:
    """The feature row of the year after each gated country's last observed year.

    ``forecast_year`` is an expression over the last observed row of ``counts``, for
    forecasting another year than the next.  The rolling statistics cover the last three observed counts, with the
    population deviation; the scaled year lies above 1.
    """
    gated = history_gate(counts, min_years)
    w = _series_window()
    last3 = w.rowsBetween(-2, 0)
    first = F.min("year").over(_country())
    last = F.max("year").over(_country())
    rows = gated.select(
        "country_name",
        "year",
        last.alias("_last"),
        F.expr(forecast_year).alias("_next"),
        _x().alias("attacks_lag1"),
        F.lag(_x(), 1).over(w).alias("attacks_lag2"),
        F.lag(_x(), 2).over(w).alias("attacks_lag3"),
        F.avg(_x()).over(last3).alias("mean_3y"),
        F.stddev_pop(_x()).over(last3).alias("std_3y"),
        (_x() - F.lag(_x(), 1).over(w)).alias("trend_1y"),
        F.try_divide((F.expr(forecast_year) - first).cast("double"), (last - first).cast("double")).alias(
            "year_scaled"
        ),
    )
    return rows.where(F.col("year") == F.col("_last")).select(
        "country_name",
        F.col("_next").cast("bigint").alias("year"),
        *FEATURES,
    )


# Reference SQL (DuckDB) of the features over country_year_counts.
_SERIES = "(PARTITION BY country_name ORDER BY year)"
LAG_FEATURES_BODY = f"""
SELECT country_name, year,
       lag(x, 1) OVER s AS attacks_lag1, lag(x, 2) OVER s AS attacks_lag2, lag(x, 3) OVER s AS attacks_lag3,
       lag(x, 1) OVER s - lag(x, 2) OVER s AS trend_1y
FROM (SELECT *, CAST(attack_count AS DOUBLE) AS x FROM country_year_counts) AS c
WINDOW s AS {_SERIES}
"""
ROLLING_FEATURES_BODY = f"""
SELECT country_name, year,
       CASE WHEN count(x) OVER r = 3 THEN avg(x) OVER r END AS mean_3y,
       CASE WHEN count(x) OVER r = 3 THEN stddev_samp(x) OVER r END AS std_3y
FROM (SELECT *, CAST(attack_count AS DOUBLE) AS x FROM country_year_counts) AS c
WINDOW r AS (PARTITION BY country_name ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
YEAR_SCALED_BODY = """
SELECT country_name, year,
       CAST(year - min(year) OVER c AS DOUBLE) / nullif(max(year) OVER c - min(year) OVER c, 0) AS year_scaled
FROM country_year_counts
WINDOW c AS (PARTITION BY country_name)
"""
TRAINING_FRAME_BODY = """
SELECT c.country_name, c.year, l.attacks_lag1, l.attacks_lag2, l.attacks_lag3, r.mean_3y, r.std_3y,
       l.trend_1y, y.year_scaled, CAST(c.attack_count AS DOUBLE) AS annual_attacks,
       ln(1 + CAST(c.attack_count AS DOUBLE)) AS label
FROM country_year_counts AS c
JOIN lag_features AS l ON c.country_name = l.country_name AND c.year = l.year
JOIN rolling_features AS r ON c.country_name = r.country_name AND c.year = r.year
JOIN year_scaled AS y ON c.country_name = y.country_name AND c.year = y.year
WHERE l.attacks_lag1 IS NOT NULL AND l.attacks_lag2 IS NOT NULL AND l.attacks_lag3 IS NOT NULL
  AND r.mean_3y IS NOT NULL AND r.std_3y IS NOT NULL AND l.trend_1y IS NOT NULL
  AND y.year_scaled IS NOT NULL
"""
HISTORY_GATE_BODY = """
SELECT country_name, year, attack_count
FROM country_year_counts
WHERE country_name IN (SELECT country_name FROM country_year_counts GROUP BY country_name HAVING count(*) >= 13)
"""
CHRONOLOGICAL_SPLIT_BODY = """
SELECT country_name, year,
       row_number() OVER (PARTITION BY country_name ORDER BY year)
         <= (count(*) OVER (PARTITION BY country_name) * 4) // 5 AS is_train
FROM training_frame
WHERE country_name IN (SELECT country_name FROM history_gate)
"""
NEXT_YEAR_FEATURES_BODY = """
SELECT country_name, year + 1 AS year, x AS attacks_lag1, p1 AS attacks_lag2, p2 AS attacks_lag3,
       (x + p1 + p2) / 3 AS mean_3y,
       sqrt(((x - (x + p1 + p2) / 3) ^ 2 + (p1 - (x + p1 + p2) / 3) ^ 2 + (p2 - (x + p1 + p2) / 3) ^ 2) / 3)
         AS std_3y,
       x - p1 AS trend_1y,
       CAST(year + 1 - first_year AS DOUBLE) / (year - first_year) AS year_scaled
FROM (
  SELECT country_name, year, CAST(attack_count AS DOUBLE) AS x,
         CAST(lag(attack_count, 1) OVER s AS DOUBLE) AS p1,
         CAST(lag(attack_count, 2) OVER s AS DOUBLE) AS p2,
         min(year) OVER (PARTITION BY country_name) AS first_year,
         max(year) OVER (PARTITION BY country_name) AS last_year
  FROM history_gate
  WINDOW s AS (PARTITION BY country_name ORDER BY year)
) AS g
WHERE year = last_year
"""

# All over the view country_year_counts.
FEATURE_RELATIONS = [
    ("lag_features", LAG_FEATURES_BODY),
    ("rolling_features", ROLLING_FEATURES_BODY),
    ("year_scaled", YEAR_SCALED_BODY),
    ("training_frame", TRAINING_FRAME_BODY),
    ("history_gate", HISTORY_GATE_BODY),
]

LAG_FEATURES_SQL = LAG_FEATURES_BODY
ROLLING_FEATURES_SQL = ROLLING_FEATURES_BODY
YEAR_SCALED_SQL = YEAR_SCALED_BODY
TRAINING_FRAME_SQL = with_relations(FEATURE_RELATIONS[:-2], TRAINING_FRAME_BODY)
HISTORY_GATE_SQL = HISTORY_GATE_BODY
CHRONOLOGICAL_SPLIT_SQL = with_relations(FEATURE_RELATIONS, CHRONOLOGICAL_SPLIT_BODY)
NEXT_YEAR_FEATURES_SQL = with_relations(FEATURE_RELATIONS, NEXT_YEAR_FEATURES_BODY)
