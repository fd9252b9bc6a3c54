"""Staging: the current version of each incident, and the aligned index series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.functions.sqltext import with_relations
from riskhouse.operators.joins import BROADCAST_ID_LIMIT
from riskhouse.sources.tables import TableStore, checkpointed

# Feed country names that differ from incident naming, mapped exactly.
INDEX_COUNTRY_ALIASES = {
    "United States of America": "United States",
    "Korea": "South Korea",
}


def latest_versions(incidents: DataFrame, key: str = "eventid", version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: its row with the greatest ``version``.

    Rows equal in key and version are copies, so any one of them stands for all.
    Planned as a row-number window with a filter of 1, which Spark turns into a
    partial per-key limit before the shuffle and a final one after it.  The
    window reads only the key and version, so the scan and the shuffle carry
    just the columns the caller goes on to use.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        incidents.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def newest_versions(incidents: DataFrame, store: TableStore | None = None, key: str = "eventid") -> DataFrame:
    """The rows of :func:`latest_versions`, for tables that are stored whole.

    Most events have one row.  Only the others go through a shuffle, unless there are too many
    of them to tell every task which they are.  ``incidents`` is read more than once.
    """
    several = incidents.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(key)
    several = checkpointed(several.where(F.col(key).isNotNull()), store, "work/repeated_events")
    if several.count() > BROADCAST_ID_LIMIT:
        return latest_versions(incidents, key)
    several = F.broadcast(several)
    repeated = incidents.join(several, key, "left_semi").unionByName(incidents.where(F.col(key).isNull()))
    single = incidents.where(F.col(key).isNotNull()).join(several, key, "left_anti")
    return single.unionByName(latest_versions(repeated, key)).select(*incidents.columns)


def stg_attacks(incidents: DataFrame, min_year_exclusive: int = 1900) -> DataFrame:
    """Current version of each incident dated after ``min_year_exclusive``, renamed.

    The year filter applies to the current version, so an event whose newest
    version is undated is absent even when an older version had a valid year.
    Missing casualty counts become 0; text is carried exactly.
    """
    return stage_current(latest_versions(incidents), min_year_exclusive)


def stage_current(current: DataFrame, min_year_exclusive: int = 1900) -> DataFrame:
    """:func:`stg_attacks` over incidents that have one row per event."""
    return current.where(F.col("iyear") > min_year_exclusive).select(
        F.col("eventid").cast("bigint").alias("event_id"),
        F.col("iyear").cast("bigint").alias("year"),
        F.col("imonth").cast("bigint").alias("month"),
        F.col("iday").cast("bigint").alias("day"),
        F.col("country_txt").alias("country_name"),
        F.col("region_txt").alias("region_name"),
        F.col("city").alias("city_name"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.coalesce(F.col("nkill").cast("double"), F.lit(0.0)).alias("killed"),
        F.coalesce(F.col("nwound").cast("double"), F.lit(0.0)).alias("wounded"),
        F.col("attacktype1_txt").alias("attack_type"),
        F.col("targtype1_txt").alias("target_type"),
        F.col("gname").alias("group_name"),
        F.col("weaptype1_txt").alias("weapon_type"),
        F.col("summary"),
    )


def align_country(country: str = "country") -> F.Column:
    expr = F.col(country)
    for feed_name, incident_name in INDEX_COUNTRY_ALIASES.items():
        expr = F.when(F.col(country) == feed_name, F.lit(incident_name)).otherwise(expr)
    return expr


def stg_economy(raw_index: DataFrame, min_year_exclusive: int = 1970) -> DataFrame:
    """Index observations after ``min_year_exclusive`` with feed names aligned."""
    return raw_index.where(F.col("year") > min_year_exclusive).select(
        F.col("year").cast("bigint").alias("year"),
        F.col("real_house_price_index").cast("double").alias("property_index"),
        align_country("country").alias("country_name"),
    )


def annual_economy(stg_econ: DataFrame) -> DataFrame:
    """Mean index per country and year over the quarters present (NULLs ignored)."""
    return stg_econ.groupBy("country_name", "year").agg(F.avg("property_index").alias("property_index"))


# Reference SQL (DuckDB) bodies; see riskhouse.functions.sqltext.
STG_ATTACKS_SQL = """
SELECT CAST(eventid AS BIGINT) AS event_id, CAST(iyear AS BIGINT) AS year,
       CAST(imonth AS BIGINT) AS month, CAST(iday AS BIGINT) AS day,
       country_txt AS country_name, region_txt AS region_name, city AS city_name,
       CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       CAST(coalesce(nkill, 0) AS DOUBLE) AS killed, CAST(coalesce(nwound, 0) AS DOUBLE) AS wounded,
       attacktype1_txt AS attack_type, targtype1_txt AS target_type, gname AS group_name,
       weaptype1_txt AS weapon_type, summary
FROM (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY ingested_at DESC) AS version_rank
      FROM incidents) AS versions
WHERE version_rank = 1 AND iyear > 1900
"""

STG_ECONOMY_BODY = """
SELECT year, real_house_price_index AS property_index,
       CASE WHEN country = 'United States of America' THEN 'United States'
            WHEN country = 'Korea' THEN 'South Korea'
            ELSE country END AS country_name
FROM raw_index
WHERE year > 1970
"""

ANNUAL_ECONOMY_BODY = """
SELECT country_name, year, avg(property_index) AS property_index
FROM stg_economy
GROUP BY country_name, year
"""



def _staging_relations():
    from riskhouse.sources.price_feed import RAW_INDEX_SQL

    return [
        ("stg_attacks", STG_ATTACKS_SQL),
        ("raw_index", RAW_INDEX_SQL),
        ("stg_economy", STG_ECONOMY_BODY),
        ("annual_economy", ANNUAL_ECONOMY_BODY),
    ]


# Relations every later reference statement can read, in dependency order.
STAGING_RELATIONS = _staging_relations()
STG_ECONOMY_SQL = with_relations(STAGING_RELATIONS[:2], STG_ECONOMY_BODY)
ANNUAL_ECONOMY_SQL = with_relations(STAGING_RELATIONS[:3], ANNUAL_ECONOMY_BODY)
