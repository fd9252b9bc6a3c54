"""Warehouse, marts, reports and key checks on small made-up tables with known results."""

from __future__ import annotations

import pytest

from riskhouse.operators import dimensions, fact, quality

STAGING = (
    "event_id long, year long, month long, day long, country_name string, region_name string, city_name string,"
    " latitude double, longitude double, attack_type string, target_type string, weapon_type string, group_name string,"
    " killed double, wounded double, summary string"
)


def event(number, year=2000, month=1, country="A", region="R", city="X", at=(1.0, 2.0), killed=1.0, wounded=2.0):
    return (number, year, month, 3, country, region, city, *at, "bomb", "bank", None, "G", killed, wounded, None)


@pytest.fixture(scope="module")
def staging(spark):
    rows = [event(i) for i in range(4)]
    rows += [event(10, year=2001, month=5), event(11, year=2001, month=7, country="B", region="S", killed=0.0)]
    rows += [event(12, year=2001, at=(None, None)), event(13, year=2001, country="B", city=None)]
    return spark.createDataFrame(rows, STAGING).cache()


@pytest.fixture(scope="module")
def index(spark):
    return spark.createDataFrame([("A", 2000, 120.0), ("B", 2001, 90.0), ("Z", 2001, 200.0)], "country_name string, year long, property_index double")


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def test_each_location_has_its_own_id(spark):
    places = [
        ("X-", (3.0, 1.0)), ("X", (-3.0, 1.0)), ("X", (3.0, 1.0)), ("X", (1.0000000001, 2.0)), ("X", (1.0000000002, 2.0)),
        ("X", (None, 2.0)), ("X", (2.0, None)), (None, (1.0, 2.0)), ("-", (1.0, 2.0)),
    ]
    made = [event(i, city=city, at=at) for i, (city, at) in enumerate(places)]
    made += [event(20, region="R-S", city="T"), event(21, region="R", city="S-T"), event(22, at=(0.0, 1.0)), event(23, at=(-0.0, 1.0))]
    stg = spark.createDataFrame(made, STAGING)
    members = dimensions.dim_location(stg).select("location_id").collect()
    assert len({r.location_id for r in members}) == len(members) == len(made) - 1
    annual = spark.createDataFrame([], "country_name string, year long, property_index double")
    used = fact.fact_attacks(stg, annual).where("location_id is not null")
    assert used.count() == len(made) - 3
    assert used.join(dimensions.dim_location(stg), "location_id", "left_anti").count() == 0


def test_fact_and_economy(staging, index):
    countries = dimensions.dim_country(staging)
    economy = dimensions.dim_economy(index, countries)
    assert rows(economy, "year", "property_index") == [(2000, 120.0), (2001, 90.0)]
    found = fact.fact_attacks(staging, index)
    assert found.count() == 8 and found.where("total_casualties = killed + wounded and incident_count = 1").count() == 8
    assert rows(found.where("location_id is null"), "event_id") == [(12,), (13,)]
    assert found.join(economy, "economy_id").count() == 6 and found.where("weapon_id is not null").count() == 0


def test_key_checks_report_injected_faults(spark):
    parents = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    children = spark.createDataFrame([("a",), ("c",), ("c",), (None,)], "parent string")
    found = quality.primary_key_check({"p": parents}, {"p": "id"})
    assert rows(found, "table_name", "key_value", "occurrences") == [("p", "b", 2), ("p", None, 1)]
    link = quality.Reference("c", "parent", "p", "id")
    orphans = quality.foreign_key_check({"p": parents, "c": children}, [link])
    assert rows(orphans, "child_table", "key_value", "occurrences") == [("c", "c", 2)]
