"""Incidents brought together with a gazetteer of populated places, by name and by distance."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskhouse.functions import exact_key, guarded_key
from riskhouse.operators.dimensions import LOCATION_PARTS, location_key_parts

EARTH_RADIUS_KM = 6371.0
NEAR_KM = 50.0


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two points given in degrees; NULL where a coordinate is."""
    lat, other_lat = F.radians(latitude), F.radians(other_latitude)
    across = F.pow(F.sin((F.radians(other_longitude) - F.radians(longitude)) / 2), 2)
    half_chord = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))


def _cube(latitude: Column, longitude: Column, edge_km: float) -> list[Column]:
    """Which cube of space a point of the globe lies in.

    Points within ``edge_km`` of each other lie in the same or adjoining cubes, at the
    poles and across the 180th meridian as well.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis * EARTH_RADIUS_KM / edge_km) for axis in axes]


def place_exposure(stg: DataFrame, gazetteer: DataFrame, radius_km: float = NEAR_KM) -> DataFrame:
    """Incidents, deaths and the latest year within ``radius_km`` of every gazetteer place.

    Incidents are summed by exact coordinates before they meet the places, so a city with many
    incidents joins as a few points.  Each place looks into its own and the 26 adjoining cubes.
    """
    points = (
        stg.where("latitude IS NOT NULL AND longitude IS NOT NULL")
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("attacks"), F.sum("killed").alias("killed"), F.max("year").alias("year"))
    )
    points = points.withColumn("cube", F.array(*_cube(F.col("latitude"), F.col("longitude"), radius_km)))
    centres = gazetteer.select(F.col("latitude").alias("centre_lat"), F.col("longitude").alias("centre_lon")).distinct()
    x, y, z = _cube(F.col("centre_lat"), F.col("centre_lon"), radius_km)
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    around = centres.withColumn("cube", F.explode(F.array(*[F.array(x + i, y + j, z + k) for i, j, k in steps])))
    far = distance_km(F.col("latitude"), F.col("longitude"), F.col("centre_lat"), F.col("centre_lon"))
    near = (
        around.join(points, "cube")
        .where(far <= radius_km)
        .groupBy(F.col("centre_lat").alias("latitude"), F.col("centre_lon").alias("longitude"))
        .agg(F.sum("attacks").alias("attacks"), F.sum("killed").alias("killed"), F.max("year").alias("latest_year"))
    )
    return gazetteer.join(near, ["latitude", "longitude"], "left").select(
        "place_id",
        "country_name",
        "place_name",
        F.coalesce("attacks", F.lit(0)).alias("nearby_attacks"),
        F.coalesce("killed", F.lit(0.0)).alias("nearby_killed"),
        "latest_year",
    )


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names in composed form, lower case and without outer spaces; accents count.

    Lower-casing can leave a letter and its accent apart, hence the second composition.
    """

    def fold(name: str) -> str:
        return unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).strip(" ")

    return names.map(fold, na_action="ignore")


def location_places(stg: DataFrame, gazetteer: DataFrame, radius_km: float = NEAR_KM) -> DataFrame:
    """The place of every location member: ``location_id``, ``place_id`` and ``incident_count``.

    Candidates are places of the member's country with its city name among their names.  A member
    with coordinates belongs to the nearest one within ``radius_km`` (ties: smaller ``place_id``);
    one without belongs to its candidate when there is just one.  Otherwise ``place_id`` is NULL.
    """
    members = (
        stg.groupBy(*LOCATION_PARTS)
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .withColumn("location_id", exact_key(*location_key_parts()))
        .withColumn("name", folded_name("city_name"))
    )
    all_names = F.concat(F.array("place_name"), F.coalesce("other_names", F.array().cast("array<string>")))
    names = (
        gazetteer.select(
            "place_id",
            "country_name",
            F.col("latitude").alias("place_lat"),
            F.col("longitude").alias("place_lon"),
            F.explode(all_names).alias("name"),
        )
        .withColumn("name", folded_name("name"))
        .distinct()
    )
    far = distance_km(F.col("latitude"), F.col("longitude"), F.col("place_lat"), F.col("place_lon"))
    return (
        members.join(names, ["country_name", "name"], "left")
        .withColumn("far", far)
        .groupBy("location_id")
        .agg(
            F.max("incident_count").alias("incident_count"),
            F.min(F.when(F.col("far") <= radius_km, F.struct("far", "place_id"))).alias("nearest"),
            F.min(F.when(F.col("far").isNull(), F.col("place_id"))).alias("first_named"),
            F.max(F.when(F.col("far").isNull(), F.col("place_id"))).alias("last_named"),
        )
        .select(
            "location_id",
            F.coalesce(
                F.col("nearest.place_id"), F.when(F.col("first_named") == F.col("last_named"), F.col("first_named"))
            ).alias("place_id"),
            "incident_count",
        )
    )


def dim_place(member_places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each gazetteer place that has incidents, with the location members merged into it."""
    merged = (
        member_places.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.count(F.lit(1)).alias("location_count"), F.sum("incident_count").alias("incident_count"))
    )
    return gazetteer.join(merged, "place_id").select(
        "place_id",
        guarded_key("country_name").alias("country_id"),
        "country_name",
        "place_name",
        "latitude",
        "longitude",
        "location_count",
        "incident_count",
    )
