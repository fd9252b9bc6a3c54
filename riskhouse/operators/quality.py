"""Key checks of the warehouse and the quarantine list of raw incidents.

Each check runs as one distributed job over all the relations it covers: the key
values of every relation are unioned, tagged with their table, and counted in a
single aggregate (with map-side partial counts, so hot keys collapse before the
shuffle).  A violation list, never a silent fix, is the output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.functions import is_calendar_date


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.child_column`` must name a ``parent.parent_column``."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


WAREHOUSE_PRIMARY_KEYS = {
    "dim_country": "country_id",
    "dim_attack": "attack_id",
    "dim_target": "target_id",
    "dim_weapon": "weapon_id",
    "dim_perpetrator": "perpetrator_id",
    "dim_date": "date_id",
    "dim_narrative": "narrative_id",
    "dim_location": "location_id",
    "dim_economy": "economy_id",
    "fact_attacks": "event_id",
}

WAREHOUSE_REFERENCES = [
    Reference("fact_attacks", "date_id", "dim_date", "date_id"),
    Reference("fact_attacks", "location_id", "dim_location", "location_id"),
    Reference("fact_attacks", "attack_id", "dim_attack", "attack_id"),
    Reference("fact_attacks", "target_id", "dim_target", "target_id"),
    Reference("fact_attacks", "perpetrator_id", "dim_perpetrator", "perpetrator_id"),
    Reference("fact_attacks", "weapon_id", "dim_weapon", "weapon_id"),
    Reference("fact_attacks", "narrative_id", "dim_narrative", "narrative_id"),
    Reference("fact_attacks", "economy_id", "dim_economy", "economy_id"),
    Reference("dim_location", "country_id", "dim_country", "country_id"),
    Reference("dim_economy", "country_id", "dim_country", "country_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_check(tables: dict[str, DataFrame], keys: dict[str, str] = WAREHOUSE_PRIMARY_KEYS) -> DataFrame:
    """Key values that are NULL or occur on more than one row, per table."""
    values = _union(
        [
            tables[name].select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"))
            for name, key in keys.items()
        ]
    )
    counts = values.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))


def foreign_key_check(
    tables: dict[str, DataFrame], references: list[Reference] = WAREHOUSE_REFERENCES
) -> DataFrame:
    """Non-NULL references whose value names no parent row, with their row counts.

    Each child table is read once for all its references.  Child values are counted
    per (table, column, value) before the join, so the anti join sees each distinct
    value once; parent keys need no de-duplication, since an anti join only tests
    existence.
    """
    columns: dict[str, list[str]] = {}
    for r in references:
        columns.setdefault(r.child_table, []).append(r.child_column)
    value = lambda c: F.struct(F.lit(c).alias("child_column"), F.col(c).cast("string").alias("key_value"))
    children = _union(
        [
            tables[name]
            .select(F.lit(name).alias("child_table"), F.inline(F.array(*[value(c) for c in names])))
            for name, names in columns.items()
        ]
    ).where(F.col("key_value").isNotNull())
    parents = _union(
        [
            tables[r.parent_table].select(
                F.lit(r.child_table).alias("child_table"),
                F.lit(r.child_column).alias("child_column"),
                F.col(r.parent_column).cast("string").alias("key_value"),
            )
            for r in references
        ]
    ).where(F.col("key_value").isNotNull())
    counted = children.groupBy("child_table", "child_column", "key_value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counted.join(parents, ["child_table", "child_column", "key_value"], "left_anti")


def keys_hold(
    tables: dict[str, DataFrame],
    keys: dict[str, str] = WAREHOUSE_PRIMARY_KEYS,
    references: list[Reference] = WAREHOUSE_REFERENCES,
) -> bool:
    """Whether :func:`primary_key_check` and :func:`foreign_key_check` surely find nothing.

    Both are answered by one count per key, told apart by 64-bit hashes, which take a quarter of
    the room of the keys in the shuffle.  Two keys of a table with the same hash count as a
    repeated one, so the full checks have the last word when this is False.
    """

    def hashed(table: str, column: str, owner: str, owners: int) -> DataFrame:
        key = F.col(column).cast("string")
        return tables[table].select(
            F.when(key.isNotNull(), F.xxhash64(F.lit(owner), key)).alias("key"), F.lit(owners).alias("owners")
        )

    owned = [hashed(name, key, name, 1) for name, key in keys.items()]
    used = [hashed(r.child_table, r.child_column, r.parent_table, 0).where("key is not null") for r in references]
    return _union(owned + used).groupBy("key").agg(F.sum("owners").alias("owners")).where("key is null or owners <> 1").isEmpty()


def incident_validation(incidents: DataFrame, min_year_exclusive: int = 1900) -> DataFrame:
    """Raw incident rows that repeat an event id or break a date, year or coordinate rule.

    One row per (distinct raw row, reason).  Identical copies are counted, not
    listed.  Copies and per-event row counts are both plain aggregates with
    map-side partial counts, so even an event id repeated on a large share of
    the rows collapses before the shuffle; the two meet in one join on event id.
    """
    versions = incidents.groupBy("eventid", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ("iyear", "imonth", "iday", "latitude", "longitude")],
    )
    per_event = incidents.groupBy("eventid").agg(F.count(F.lit(1)).alias("event_rows"))
    rows = versions.join(per_event, "eventid")
    lat, lon = F.col("latitude"), F.col("longitude")
    reasons = F.array(
        F.when(F.col("event_rows") > 1, F.lit("repeated_event")),
        F.when(F.col("iyear") <= min_year_exclusive, F.lit("year_out_of_range")),
        F.when(
            (F.col("imonth") > 12)
            | (
                (F.col("imonth") != 0)
                & (F.col("iday") != 0)
                & ~is_calendar_date("iyear", "imonth", "iday")
            ),
            F.lit("impossible_date"),
        ),
        F.when(
            (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180),
            F.lit("coordinates_out_of_range"),
        ),
        F.when(lat.isNull() != lon.isNull(), F.lit("half_located")),
    )
    return rows.select(
        "eventid",
        "ingested_at",
        F.explode(F.array_compact(reasons)).alias("reason"),
        F.col("copies").cast("bigint").alias("copies"),
    )


# Reference SQL (DuckDB) of the checks.
def _pk_union() -> str:
    parts = [
        f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value FROM {name}"
        for name, key in WAREHOUSE_PRIMARY_KEYS.items()
    ]
    return "\nUNION ALL\n".join(parts)


def _fk_union(side: str) -> str:
    parts = []
    for r in WAREHOUSE_REFERENCES:
        table, column = (r.child_table, r.child_column) if side == "child" else (r.parent_table, r.parent_column)
        parts.append(
            f"SELECT '{r.child_table}' AS child_table, '{r.child_column}' AS child_column, "
            f"CAST({column} AS VARCHAR) AS key_value FROM {table} WHERE {column} IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


INCIDENT_VALIDATION_SQL = """
WITH versions AS (
  SELECT eventid, ingested_at, any_value(iyear) AS iyear, any_value(imonth) AS imonth,
         any_value(iday) AS iday, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
         count(*) AS copies
  FROM incidents GROUP BY eventid, ingested_at
),
events AS (SELECT eventid, count(*) AS event_rows FROM incidents GROUP BY eventid),
flagged AS (SELECT v.*, e.event_rows FROM versions AS v JOIN events AS e ON v.eventid = e.eventid)
SELECT eventid, ingested_at, 'repeated_event' AS reason, copies FROM flagged WHERE event_rows > 1
UNION ALL
SELECT eventid, ingested_at, 'year_out_of_range', copies FROM flagged WHERE iyear <= 1900
UNION ALL
SELECT eventid, ingested_at, 'impossible_date', copies FROM flagged
WHERE imonth > 12 OR (imonth <> 0 AND iday <> 0
  AND try_cast(printf('%04d-%02d-%02d', iyear, imonth, iday) AS DATE) IS NULL)
UNION ALL
SELECT eventid, ingested_at, 'coordinates_out_of_range', copies FROM flagged
WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
UNION ALL
SELECT eventid, ingested_at, 'half_located', copies FROM flagged
WHERE (latitude IS NULL) <> (longitude IS NULL)
"""
