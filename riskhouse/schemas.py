"""Declared schemas of the raw inputs and of the published outputs."""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENT_COLUMNS = [
    ("eventid", T.LongType()),
    ("iyear", T.LongType()),
    ("imonth", T.LongType()),
    ("iday", T.LongType()),
    ("country_txt", T.StringType()),
    ("region_txt", T.StringType()),
    ("provstate", T.StringType()),
    ("city", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("success", T.LongType()),
    ("attacktype1_txt", T.StringType()),
    ("targtype1_txt", T.StringType()),
    ("gname", T.StringType()),
    ("nperps", T.DoubleType()),
    ("weaptype1_txt", T.StringType()),
    ("nkill", T.DoubleType()),
    ("nwound", T.DoubleType()),
    ("summary", T.StringType()),
    ("ingested_at", T.TimestampType()),
]

INCIDENTS = T.StructType([T.StructField(n, t) for n, t in INCIDENT_COLUMNS])

PREDICTIONS = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("prediction_year", T.LongType()),
        T.StructField("predicted_attacks", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("xgb_accuracy", T.DoubleType()),
        T.StructField("rf_accuracy", T.DoubleType()),
        T.StructField("winner_accuracy", T.DoubleType()),
        T.StructField("model_used", T.StringType()),
    ]
)

TASK_RUNS = T.StructType(
    [
        T.StructField("deployment", T.StringType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("execution_date", T.TimestampNTZType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)

AUDIT_LOG = T.StructType(
    [T.StructField("log_id", T.LongType())]
    + list(TASK_RUNS.fields)
    + [T.StructField("created_at", T.TimestampType())]
)

RAW_INDEX = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("real_house_price_index", T.DoubleType()),
        T.StructField("year", T.LongType()),
    ]
)
