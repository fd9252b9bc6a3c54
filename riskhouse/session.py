"""A Spark session configured for these jobs.

The settings are the ones the jobs rely on at scale: adaptive execution with
skew-join splitting and partition coalescing, UTC session time, and Arrow transfer
for the model fits.  Existing settings of a running session are kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(app_name: str = "riskhouse", shuffle_partitions: int | None = None) -> SparkSession:
    """Get or create the session with the recommended settings.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128-256 MB of the largest shuffle (the incident version shuffle).
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
