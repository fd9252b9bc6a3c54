"""Dimensions of the incident warehouse, each a distinct projection of staging.

Every dimension key is a surrogate key (an MD5 of the member's natural-key text),
so hashing happens once per distinct member, after the distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.functions import NULL_KEY_TEXT, coordinate_text, exact_key, guarded_key, partial_date, surrogate_key
from riskhouse.functions.sqltext import with_relations
from riskhouse.operators.staging import STAGING_RELATIONS

NO_SUMMARY = "No summary available"

LOCATION_PARTS = ["country_name", "region_name", "city_name", "latitude", "longitude"]


def _single_column_dimension(stg: DataFrame, column: str, key: str, keep_null: bool = True) -> DataFrame:
    members = stg.select(column)
    if not keep_null:
        members = members.where(F.col(column).isNotNull())
    return members.distinct().select(surrogate_key(column).alias(key), column)


def dim_country(stg: DataFrame) -> DataFrame:
    """Each distinct country, NULL included, keyed by the MD5 of its name."""
    return _single_column_dimension(stg, "country_name", "country_id")


def dim_attack(stg: DataFrame) -> DataFrame:
    """Each distinct attack type, NULL included."""
    return _single_column_dimension(stg, "attack_type", "attack_id")


def dim_target(stg: DataFrame) -> DataFrame:
    """Each distinct target type, NULL included."""
    return _single_column_dimension(stg, "target_type", "target_id")


def dim_weapon(stg: DataFrame) -> DataFrame:
    """Each distinct weapon type, NULL included."""
    return _single_column_dimension(stg, "weapon_type", "weapon_id")


def dim_perpetrator(stg: DataFrame) -> DataFrame:
    """Each distinct named group; incidents without a group are left out."""
    return _single_column_dimension(stg, "group_name", "perpetrator_id", keep_null=False)


def date_key(year="year", month="month", day="day"):
    return surrogate_key(year, month, day)


def dim_date(stg: DataFrame) -> DataFrame:
    """The observed (year, month, day) triples, partial dates included.

    ``full_date`` is NULL when the month or day is unknown (0); a known month and
    day that form no calendar date fail the job.
    """
    return (
        stg.select("year", "month", "day")
        .distinct()
        .select(
            date_key().alias("date_id"),
            "year",
            "month",
            "day",
            partial_date("year", "month", "day").alias("full_date"),
        )
    )


def narrative_key(event_id="event_id"):
    return surrogate_key(event_id)


def dim_narrative(stg: DataFrame) -> DataFrame:
    """One narrative per event; staging already holds one row per event, so no shuffle."""
    return stg.select(
        narrative_key().alias("narrative_id"),
        F.col("event_id").alias("original_event_id"),
        F.coalesce("summary", F.lit(NO_SUMMARY)).alias("incident_summary"),
    )


def location_key_parts():
    return [
        F.col("country_name"),
        F.col("region_name"),
        F.col("city_name"),
        coordinate_text("latitude"),
        coordinate_text("longitude"),
    ]


def dim_location(stg: DataFrame) -> DataFrame:
    """Each distinct (country, region, city, latitude, longitude), NULL parts included.

    The country id is the country dimension's key of the name, a pure function of
    it, so no join with the country dimension is needed; a NULL country gets NULL.
    """
    return (
        stg.select(*LOCATION_PARTS)
        .distinct()
        .select(
            exact_key(*location_key_parts()).alias("location_id"),
            guarded_key("country_name").alias("country_id"),
            *LOCATION_PARTS,
        )
    )


def economy_key(country_name="country_name", year="year"):
    return surrogate_key(country_name, year)


def dim_economy(annual_econ: DataFrame, countries: DataFrame) -> DataFrame:
    """Yearly index of the incident countries, keyed by (country, year).

    ``countries`` is the country dimension; index countries without incidents drop
    out.  Both sides are small (one row per country or country-year).
    """
    return annual_econ.join(countries.where(F.col("country_name").isNotNull()), "country_name").select(
        economy_key().alias("economy_id"),
        "country_id",
        F.col("year").cast("bigint").alias("year"),
        "property_index",
    )


# Reference SQL (DuckDB): each dimension over staging, as distinct members hashed.
def _key(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), '{NULL_KEY_TEXT}')"


DIM_COUNTRY_BODY = f"""
SELECT md5({_key('country_name')}) AS country_id, country_name
FROM (SELECT DISTINCT country_name FROM stg_attacks) AS members
"""
DIM_ATTACK_BODY = f"""
SELECT md5({_key('attack_type')}) AS attack_id, attack_type
FROM (SELECT DISTINCT attack_type FROM stg_attacks) AS members
"""
DIM_TARGET_BODY = f"""
SELECT md5({_key('target_type')}) AS target_id, target_type
FROM (SELECT DISTINCT target_type FROM stg_attacks) AS members
"""
DIM_WEAPON_BODY = f"""
SELECT md5({_key('weapon_type')}) AS weapon_id, weapon_type
FROM (SELECT DISTINCT weapon_type FROM stg_attacks) AS members
"""
DIM_PERPETRATOR_BODY = f"""
SELECT md5({_key('group_name')}) AS perpetrator_id, group_name
FROM (SELECT DISTINCT group_name FROM stg_attacks WHERE group_name IS NOT NULL) AS members
"""
DIM_DATE_BODY = f"""
SELECT md5({_key('year')} || '-' || {_key('month')} || '-' || {_key('day')}) AS date_id,
       year, month, day,
       CASE WHEN month <> 0 AND day <> 0 THEN make_date(year, month, day) END AS full_date
FROM (SELECT DISTINCT year, month, day FROM stg_attacks) AS members
"""
DIM_NARRATIVE_BODY = f"""
SELECT md5({_key('event_id')}) AS narrative_id, event_id AS original_event_id,
       coalesce(summary, '{NO_SUMMARY}') AS incident_summary
FROM stg_attacks
"""

DIM_COUNTRY_SQL = with_relations(STAGING_RELATIONS, DIM_COUNTRY_BODY)
DIM_ATTACK_SQL = with_relations(STAGING_RELATIONS, DIM_ATTACK_BODY)
DIM_TARGET_SQL = with_relations(STAGING_RELATIONS, DIM_TARGET_BODY)
DIM_WEAPON_SQL = with_relations(STAGING_RELATIONS, DIM_WEAPON_BODY)
DIM_PERPETRATOR_SQL = with_relations(STAGING_RELATIONS, DIM_PERPETRATOR_BODY)
DIM_DATE_SQL = with_relations(STAGING_RELATIONS, DIM_DATE_BODY)
DIM_NARRATIVE_SQL = with_relations(STAGING_RELATIONS, DIM_NARRATIVE_BODY)
