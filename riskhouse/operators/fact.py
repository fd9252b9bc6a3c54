"""The incident fact table.

The dimension lookups of the fact are equality joins on natural keys, and every
dimension key except the economy's is a pure function of those natural keys.  Each
such lookup therefore equals computing the key from the fact's own columns when no
part is NULL, which needs no join and no shuffle against the fact-sized location
and narrative dimensions.  Only the economy lookup is a real join, against a
relation bounded by one index document (countries times years), broadcast after a
size check.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.functions import exact_key, guarded_key
from riskhouse.operators.dimensions import economy_key, location_key_parts
from riskhouse.operators.joins import broadcast_if_bounded

FACT_COLUMNS = [
    "date_id",
    "location_id",
    "attack_id",
    "target_id",
    "perpetrator_id",
    "weapon_id",
    "narrative_id",
    "economy_id",
    "event_id",
    "killed",
    "wounded",
    "total_casualties",
    "incident_count",
]


def economy_lookup(annual_econ: DataFrame) -> DataFrame:
    """(country_name, year) -> economy_id for every country-year of the index."""
    return annual_econ.select("country_name", F.col("year").cast("bigint").alias("year")).where(
        F.col("country_name").isNotNull()
    ).select("country_name", "year", economy_key().alias("economy_id"))


def fact_attacks(stg: DataFrame, annual_econ: DataFrame) -> DataFrame:
    """One row per staged event with its dimension keys and casualty measures.

    A key is NULL when any of its parts is NULL, as an equality lookup would give.
    """
    econ = broadcast_if_bounded(economy_lookup(annual_econ))
    located = stg.select(
        "*",
        guarded_key("year", "month", "day").alias("date_id"),
        F.when(reduce(and_, [p.isNotNull() for p in location_key_parts()]), exact_key(*location_key_parts())).alias(
            "location_id"
        ),
        guarded_key("attack_type").alias("attack_id"),
        guarded_key("target_type").alias("target_id"),
        guarded_key("group_name").alias("perpetrator_id"),
        guarded_key("weapon_type").alias("weapon_id"),
        guarded_key("event_id").alias("narrative_id"),
    )
    return located.join(econ, ["country_name", "year"], "left").select(
        "date_id",
        "location_id",
        "attack_id",
        "target_id",
        "perpetrator_id",
        "weapon_id",
        "narrative_id",
        "economy_id",
        "event_id",
        "killed",
        "wounded",
        (F.col("killed") + F.col("wounded")).alias("total_casualties"),
        F.lit(1).cast("int").alias("incident_count"),
    )
