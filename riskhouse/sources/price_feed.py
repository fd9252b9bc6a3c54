"""The quarterly house-price index feed: pick a fetch and flatten its JSON document.

A successful fetch body holds ``dataSets[0].series``, a map from series keys such as
``3:0:0`` to ``{"observations": {"<p>": [value, ...]}}``.  The first ``:`` field of a
series key is a 0-based position in ``structure.dimensions.series[0].values`` (the
country), and the observation key a 0-based position in
``structure.dimensions.observation[0].values`` (the quarter).  Flattening is two map
explodes and two array lookups, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "dataSets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "series",
                            T.MapType(
                                T.StringType(),
                                T.StructType(
                                    [
                                        T.StructField(
                                            "observations",
                                            T.MapType(T.StringType(), T.ArrayType(T.DoubleType())),
                                        )
                                    ]
                                ),
                            ),
                        )
                    ]
                )
            ),
        ),
        T.StructField(
            "structure",
            T.StructType(
                [
                    T.StructField(
                        "dimensions",
                        T.StructType(
                            [
                                T.StructField(
                                    "series",
                                    T.ArrayType(
                                        T.StructType(
                                            [
                                                T.StructField(
                                                    "values",
                                                    T.ArrayType(
                                                        T.StructType([T.StructField("name", T.StringType())])
                                                    ),
                                                )
                                            ]
                                        )
                                    ),
                                ),
                                T.StructField(
                                    "observation",
                                    T.ArrayType(
                                        T.StructType(
                                            [
                                                T.StructField(
                                                    "values",
                                                    T.ArrayType(
                                                        T.StructType([T.StructField("id", T.StringType())])
                                                    ),
                                                )
                                            ]
                                        )
                                    ),
                                ),
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)


def successful_fetches(price_feed: DataFrame) -> DataFrame:
    """Fetches that returned a document: status 200 and a body."""
    return price_feed.where((F.col("status_code") == 200) & F.col("body").isNotNull())


def latest_successful_fetch(price_feed: DataFrame) -> DataFrame:
    """The one successful fetch with the greatest fetched_at (ties: greater fetch_id)."""
    return (
        successful_fetches(price_feed)
        .orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
        .limit(1)
    )


def flatten_fetches(fetches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per observation of each fetch's first dataset.

    Returns ``keep`` columns of the fetch followed by country, period,
    real_house_price_index and year.  A series without observations gives no rows.
    """
    keep = keep or []
    doc = fetches.select(*keep, F.from_json("body", BODY_SCHEMA).alias("doc"))
    dims = F.col("doc.structure.dimensions")
    series = doc.select(
        *keep,
        dims["series"].getItem(0)["values"].alias("countries"),
        dims["observation"].getItem(0)["values"].alias("periods"),
        F.explode(F.col("doc.dataSets").getItem(0)["series"]).alias("series_key", "series"),
    )
    obs = series.select(
        *keep,
        "countries",
        "periods",
        "series_key",
        F.explode("series.observations").alias("obs_key", "values"),
    )
    country_pos = F.split("series_key", ":").getItem(0).cast("int")
    period_pos = F.col("obs_key").cast("int")
    period = F.try_element_at("periods", period_pos + 1)["id"]
    return obs.select(
        *keep,
        F.try_element_at("countries", country_pos + 1)["name"].alias("country"),
        period.alias("period"),
        F.try_element_at("values", F.lit(1)).alias("real_house_price_index"),
        F.substring(period, 1, 4).cast("bigint").alias("year"),
    )


def flatten_latest(price_feed: DataFrame) -> DataFrame:
    """The raw index table: the newest successful fetch, flattened."""
    return flatten_fetches(latest_successful_fetch(price_feed))


def fetch_revisions(price_feed: DataFrame) -> DataFrame:
    """Index values added, removed or revised between consecutive successful fetches.

    Each fetch's observations meet the previous successful fetch's on
    (country, period) in one full outer join; the fetch order is a window over the
    fetch list only, never over observations.
    """
    fetches = successful_fetches(price_feed)
    order = Window.orderBy("fetched_at", "fetch_id")
    chain = fetches.select(
        "fetch_id",
        F.lag("fetch_id").over(order).alias("prev_fetch_id"),
        F.lead("fetch_id").over(order).alias("next_fetch_id"),
    )
    obs = flatten_fetches(fetches, keep=["fetch_id"])
    newer = (
        obs.join(chain.where(F.col("prev_fetch_id").isNotNull()), "fetch_id")
        .select("fetch_id", "country", "period", F.col("real_house_price_index").alias("new_value"))
        .withColumn("in_new", F.lit(True))
    )
    older = (
        obs.join(chain.where(F.col("next_fetch_id").isNotNull()), "fetch_id")
        .select(
            F.col("next_fetch_id").alias("fetch_id"),
            "country",
            "period",
            F.col("real_house_price_index").alias("old_value"),
        )
        .withColumn("in_old", F.lit(True))
    )
    both = newer.join(older, ["fetch_id", "country", "period"], "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("revised"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            F.col("fetch_id").cast("bigint"),
            "country",
            "period",
            "old_value",
            "new_value",
            "change",
        )
    )


# Reference SQL (DuckDB): the newest successful fetch, flattened.
RAW_INDEX_SQL = r"""
WITH latest AS (
  SELECT body FROM price_feed
  WHERE status_code = 200 AND body IS NOT NULL
  ORDER BY fetched_at DESC, fetch_id DESC
  LIMIT 1
),
doc AS (
  SELECT json_transform(body, '{"dataSets": [{"series": "MAP(VARCHAR, STRUCT(observations MAP(VARCHAR, DOUBLE[])))"}],
    "structure": {"dimensions": {"series": [{"values": [{"name": "VARCHAR"}]}],
                                 "observation": [{"values": [{"id": "VARCHAR"}]}]}}}') AS d
  FROM latest
),
series AS (
  SELECT d.structure.dimensions.series[1]."values" AS countries,
         d.structure.dimensions.observation[1]."values" AS periods,
         unnest(map_entries(d.dataSets[1].series)) AS s
  FROM doc
),
obs AS (
  SELECT countries, periods, s.key AS series_key, unnest(map_entries(s.value.observations)) AS o
  FROM series
)
SELECT countries[CAST(split_part(series_key, ':', 1) AS INTEGER) + 1].name AS country,
       periods[CAST(o.key AS INTEGER) + 1].id AS period,
       o.value[1] AS real_house_price_index,
       CAST(substr(periods[CAST(o.key AS INTEGER) + 1].id, 1, 4) AS BIGINT) AS year
FROM obs
"""

# Reference SQL (DuckDB): changes between consecutive successful fetches.
PRICE_FEED_REVISIONS_SQL = r"""
WITH fetches AS (
  SELECT fetch_id, fetched_at, body FROM price_feed WHERE status_code = 200 AND body IS NOT NULL
),
chain AS (
  SELECT fetch_id, lag(fetch_id) OVER (ORDER BY fetched_at, fetch_id) AS prev_id FROM fetches
),
doc AS (
  SELECT fetch_id, json_transform(body, '{"dataSets": [{"series": "MAP(VARCHAR, STRUCT(observations MAP(VARCHAR, DOUBLE[])))"}],
    "structure": {"dimensions": {"series": [{"values": [{"name": "VARCHAR"}]}],
                                 "observation": [{"values": [{"id": "VARCHAR"}]}]}}}') AS d
  FROM fetches
),
series AS (
  SELECT fetch_id, d.structure.dimensions.series[1]."values" AS countries,
         d.structure.dimensions.observation[1]."values" AS periods,
         unnest(map_entries(d.dataSets[1].series)) AS s
  FROM doc
),
obs AS (
  SELECT fetch_id, countries, periods, s.key AS series_key, unnest(map_entries(s.value.observations)) AS o
  FROM series
),
flat AS (
  SELECT fetch_id, countries[CAST(split_part(series_key, ':', 1) AS INTEGER) + 1].name AS country,
         periods[CAST(o.key AS INTEGER) + 1].id AS period, o.value[1] AS value
  FROM obs
),
newer AS (SELECT c.fetch_id, f.country, f.period, f.value FROM chain AS c JOIN flat AS f ON f.fetch_id = c.fetch_id
          WHERE c.prev_id IS NOT NULL),
older AS (SELECT c.fetch_id, f.country, f.period, f.value FROM chain AS c JOIN flat AS f ON f.fetch_id = c.prev_id)
SELECT coalesce(n.fetch_id, o.fetch_id) AS fetch_id, coalesce(n.country, o.country) AS country,
       coalesce(n.period, o.period) AS period, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.fetch_id IS NULL THEN 'added' WHEN n.fetch_id IS NULL THEN 'removed' ELSE 'revised' END AS change
FROM newer AS n
FULL OUTER JOIN older AS o ON n.fetch_id = o.fetch_id AND n.country = o.country AND n.period = o.period
WHERE o.fetch_id IS NULL OR n.fetch_id IS NULL OR o.value IS DISTINCT FROM n.value
"""
