"""How the risk mart's investment signals changed as incidents and index fetches arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.functions import investment_signal
from riskhouse.operators import staging
from riskhouse.sources.price_feed import flatten_fetches, successful_fetches


def signal_history(incidents: DataFrame, price_feed: DataFrame, min_year_exclusive: int = 1900) -> DataFrame:
    """Every unbroken run of index fetches over which a country-year kept its signal.

    The mart is not rebuilt for each fetch.  An incident version counts from the first fetch after
    it arrived until a newer version does, so it adds one there and takes one away here, and
    running sums of those changes give the incidents of a country-year at every fetch.
    """
    same_time = Window.partitionBy("fetched_at").orderBy(F.col("fetch_id").desc())
    fetches = successful_fetches(price_feed).withColumn("place", F.row_number().over(same_time)).where("place = 1")
    # One row: the fetch times in order.  A fetch is known by its place among them, from 1.
    times = F.broadcast(fetches.agg(F.sort_array(F.collect_list("fetched_at")).alias("times")))

    changes = _incident_changes(incidents, times, min_year_exclusive)
    index = _index_by_fetch(fetches, times)
    by_fetch = (
        changes.unionByName(index, allowMissingColumns=True)
        .groupBy("country_name", "year", "fetch")
        .agg(F.sum("change").alias("change"), F.max("property_index").alias("property_index"), F.max("listed").alias("listed"))
    )
    country_year = Window.partitionBy("country_name", "year").orderBy("fetch")
    signals = (
        by_fetch.withColumn("total_attacks", F.sum("change").over(country_year))
        .where("listed AND total_attacks > 0")
        .withColumn("investment_signal", investment_signal("total_attacks", "property_index"))
    )
    # Within a run of one signal, the fetch less its rank stays the same.
    one_signal = Window.partitionBy("country_name", "year", "investment_signal").orderBy("fetch")
    runs = (
        signals.withColumn("run", F.col("fetch") - F.row_number().over(one_signal))
        .groupBy("country_name", "year", "investment_signal", "run")
        .agg(F.min("fetch").alias("first"), F.max("fetch").alias("last"))
    )
    return runs.crossJoin(times).select(
        "country_name",
        "year",
        "investment_signal",
        F.get("times", F.col("first") - 1).alias("valid_from"),
        F.get("times", F.col("last")).alias("valid_to"),
    )


def _incident_changes(incidents: DataFrame, times: DataFrame, min_year_exclusive: int) -> DataFrame:
    """By how much each fetch changed the located incidents of a country-year."""
    located = F.lit(True)
    for part in ("country_txt", "region_txt", "city", "latitude", "longitude"):
        located = located & F.col(part).isNotNull()
    counted = located & F.coalesce(F.col("iyear") > min_year_exclusive, F.lit(False))
    seen = incidents.crossJoin(times).select(
        "eventid",
        "ingested_at",
        F.struct(F.col("country_txt").alias("country_name"), F.col("iyear").cast("bigint").alias("year"), counted.alias("counted")).alias("event"),
        (F.size(F.filter("times", lambda t: t < F.col("ingested_at"))) + 1).alias("fetch"),
        F.size("times").alias("fetches"),
    )
    # Of the versions that one fetch is the first to see, only the newest ever counts.
    newest = seen.where("fetch <= fetches").groupBy("eventid", "fetch").agg(F.max_by("event", "ingested_at").alias("event"))
    replaced = F.lead("fetch").over(Window.partitionBy("eventid").orderBy("fetch"))
    steps = F.array(
        F.struct(F.col("fetch"), F.lit(1).alias("change")),
        F.struct(F.col("replaced").alias("fetch"), F.lit(-1).alias("change")),
    )
    return (
        newest.withColumn("replaced", replaced)
        .where("event.counted")
        .select("event.country_name", "event.year", F.inline(steps))
        .where("fetch IS NOT NULL")
        .groupBy("country_name", "year", "fetch")
        .agg(F.sum("change").alias("change"))
    )


def _index_by_fetch(fetches: DataFrame, times: DataFrame) -> DataFrame:
    """The yearly index of each country as every fetch gave it."""
    observed = flatten_fetches(fetches, keep=["fetched_at"]).where(F.col("year") > 1970)
    return (
        observed.groupBy(staging.align_country().alias("country_name"), "year", "fetched_at")
        .agg(F.avg(F.col("real_house_price_index").cast("double")).alias("property_index"))
        .crossJoin(times)
        .select(
            "country_name",
            "year",
            F.array_position("times", F.col("fetched_at")).cast("int").alias("fetch"),
            "property_index",
            F.lit(True).alias("listed"),
            F.lit(0).cast("bigint").alias("change"),
        )
    )
