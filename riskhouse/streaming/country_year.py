"""Located-incident counts per country and year, maintained as incident versions arrive.

The newest version of each event is stored.  A micro-batch adds its versions to them, lists those
that they replace, and adds its events to the stored counts in place of the versions they replace;
both are committed together with the batch number, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskhouse.plans.upserts import append_versions
from riskhouse.sources.tables import TableStore

COUNTS = "country_year_counts"
VERSIONS = "counted_versions"
COUNTED_COLUMNS = ["eventid", "ingested_at", "iyear", "country_txt", "region_txt", "city", "latitude", "longitude"]
MIN_YEAR_EXCLUSIVE = 1900


def located_counts(versions: DataFrame, sign: int = 1) -> DataFrame:
    """Versions dated after 1900 and fully located, per country and year."""
    located = F.col("iyear") > MIN_YEAR_EXCLUSIVE
    for column in ("country_txt", "region_txt", "city", "latitude", "longitude"):
        located = located & F.col(column).isNotNull()
    per_year = versions.where(located).groupBy(F.col("country_txt").alias("country_name"), F.col("iyear").cast("bigint").alias("year"))
    return per_year.agg((F.count(F.lit(1)) * sign).alias("attack_count"))


def count_batch(batch: DataFrame, batch_id: int, store: TableStore) -> None:
    """Merge one batch of raw incident versions into the stored counts."""
    done = store.note("counted_batch")
    if done is not None and batch_id <= done:
        return
    merged = append_versions(store, VERSIONS, batch.select(*COUNTED_COLUMNS))
    counts = located_counts(merged.arrived).union(located_counts(merged.replaced, -1))
    if store.exists(COUNTS):
        counts = counts.union(store.read(COUNTS))
    counts = counts.groupBy("country_name", "year").agg(F.sum("attack_count").alias("attack_count")).where("attack_count > 0")
    store.commit({VERSIONS: merged.table, COUNTS: store.stage(counts, COUNTS)}, {"counted_batch": batch_id})


def start_country_year_counts(
    arrivals: DataFrame, store: TableStore, checkpoint_path: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Start the counting query over a streaming DataFrame of raw incident versions.

    ``until_caught_up`` processes what has arrived and stops (a scheduled run);
    otherwise the query keeps running.  Progress lives under ``checkpoint_path``, which
    belongs to one ``store``.
    """
    writer = (
        arrivals.writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, store))
        .option("checkpointLocation", checkpoint_path)
        .queryName("country_year_counts")
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(store: TableStore) -> DataFrame:
    """The maintained counts: one row per (country, year) with at least one incident."""
    return store.read_or_empty(COUNTS, "country_name string, year bigint, attack_count bigint")
