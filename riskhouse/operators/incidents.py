"""Analytics over the raw incident feed: arrivals, corrections, spreads and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.functions import is_calendar_date, utc_date
from riskhouse.functions.sqltext import with_relations
from riskhouse.operators.operations import QUANTILE_ACCURACY
from riskhouse.operators.staging import STAGING_RELATIONS

UNATTRIBUTED = "Unknown"


def event_date(min_year_exclusive: int = 1900) -> F.Column:
    """The calendar date of an incident when its year, month and day are all known."""
    y, m, d = F.col("iyear"), F.col("imonth"), F.col("iday")
    known = (y > min_year_exclusive) & (m != 0) & (d != 0) & is_calendar_date(y, m, d)
    return F.when(known, F.make_date(y, m, d))


def late_arrival_report(incidents: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Rows arrived per UTC day, how many had a known date and how many came late."""
    rows = incidents.select(
        utc_date("ingested_at").alias("arrival_date"),
        event_date().alias("_event_date"),
    ).withColumn("_lateness", F.datediff("arrival_date", "_event_date").cast("bigint"))
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("arrived_rows"),
        F.count("_event_date").alias("dated_rows"),
        F.count(F.when(F.col("_lateness") > late_after_days, 1)).alias("late_rows"),
        F.max("_lateness").alias("max_lateness_days"),
    )


def incident_corrections(incidents: DataFrame) -> DataFrame:
    """Events delivered in more than one version, with first and latest casualty figures.

    Copies of a version collapse first, then versions are counted per event; both steps
    combine before their shuffle, so an event with many versions fills no buffer.
    """
    first = F.min_by(F.struct("nkill", "nwound"), "ingested_at")
    last = F.max_by(F.struct("nkill", "nwound"), "ingested_at")
    versions = incidents.groupBy("eventid", "ingested_at").agg(F.first("nkill").alias("nkill"), F.first("nwound").alias("nwound"))
    per_event = versions.groupBy("eventid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return per_event.where(F.col("versions") >= 2).select(
        "eventid",
        "versions",
        "first_ingested_at",
        "last_ingested_at",
        F.col("_first.nkill").alias("killed_first"),
        F.col("_last.nkill").alias("killed_last"),
        F.col("_first.nwound").alias("wounded_first"),
        F.col("_last.nwound").alias("wounded_last"),
    )


def casualty_quantiles(stg: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of casualties per incident, per country."""
    q = F.percentile_approx(F.col("killed") + F.col("wounded"), [0.5, 0.9], accuracy)
    return (
        stg.groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("incidents"), q.alias("_q"))
        .select(
            "country_name",
            "incidents",
            F.col("_q").getItem(0).alias("p50_casualties"),
            F.col("_q").getItem(1).alias("p90_casualties"),
        )
    )


def group_count_estimate(stg: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct named groups per country and year.

    A HyperLogLog++ sketch per group merges map-side, so one country holding a
    large share of the events costs no more than any other.
    """
    named = F.when(F.col("group_name") != UNATTRIBUTED, F.col("group_name"))
    return stg.groupBy("country_name", "year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.approx_count_distinct(named, relative_sd).alias("groups"),
    )


def country_name_reconciliation(stg: DataFrame, stg_econ: DataFrame) -> DataFrame:
    """Each country name on either side, and which side has it."""
    left = stg.select("country_name").distinct().withColumn("in_incidents", F.lit(True))
    right = stg_econ.select("country_name").distinct().withColumn("in_index", F.lit(True))
    both = left.join(right, left["country_name"].eqNullSafe(right["country_name"]), "full_outer")
    return both.select(
        F.coalesce(left["country_name"], right["country_name"]).alias("country_name"),
        F.coalesce("in_incidents", F.lit(False)).alias("in_incidents"),
        F.coalesce("in_index", F.lit(False)).alias("in_index"),
    )


# Reference SQL (DuckDB).
LATE_ARRIVAL_REPORT_SQL = """
WITH rows AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date,
         CASE WHEN iyear > 1900 AND imonth <> 0 AND iday <> 0
              THEN try_cast(printf('%04d-%02d-%02d', iyear, imonth, iday) AS DATE) END AS event_date
  FROM incidents
)
SELECT arrival_date, count(*) AS arrived_rows, count(event_date) AS dated_rows,
       count(*) FILTER (WHERE arrival_date - event_date > 30) AS late_rows,
       CAST(max(arrival_date - event_date) AS BIGINT) AS max_lateness_days
FROM rows
GROUP BY arrival_date
"""
INCIDENT_CORRECTIONS_SQL = """
WITH versions AS (
  SELECT eventid, ingested_at, any_value(nkill) AS nkill, any_value(nwound) AS nwound
  FROM incidents GROUP BY eventid, ingested_at
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY ingested_at) AS first_rank,
         row_number() OVER (PARTITION BY eventid ORDER BY ingested_at DESC) AS last_rank,
         count(*) OVER (PARTITION BY eventid) AS versions
  FROM versions
)
SELECT f.eventid, f.versions, f.ingested_at AS first_ingested_at, l.ingested_at AS last_ingested_at,
       f.nkill AS killed_first, l.nkill AS killed_last, f.nwound AS wounded_first, l.nwound AS wounded_last
FROM ranked AS f JOIN ranked AS l ON f.eventid = l.eventid AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.versions >= 2
"""
COUNTRY_NAME_RECONCILIATION_BODY = """
SELECT coalesce(a.country_name, e.country_name) AS country_name,
       a.present IS NOT NULL AS in_incidents,
       e.present IS NOT NULL AS in_index
FROM (SELECT DISTINCT country_name, TRUE AS present FROM stg_attacks) AS a
FULL OUTER JOIN (SELECT DISTINCT country_name, TRUE AS present FROM stg_economy) AS e
  ON a.country_name IS NOT DISTINCT FROM e.country_name
"""

COUNTRY_NAME_RECONCILIATION_SQL = with_relations(STAGING_RELATIONS, COUNTRY_NAME_RECONCILIATION_BODY)
