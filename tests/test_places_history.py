"""Places near incidents, merged spellings, and the history of signals."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riskhouse import jobs
from riskhouse.operators import history, places

EVENTS = (
    "event_id long, country_name string, region_name string, city_name string, "
    "latitude double, longitude double, killed double, year long"
)
PLACES = "place_id long, country_name string, place_name string, other_names array<string>, latitude double, longitude double"


def kilometres(a, b):
    """Distance by the angle between two unit vectors, unlike the operator's own formula."""
    (lat, lon), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    dot = math.sin(lat) * math.sin(lat2) + math.cos(lat) * math.cos(lat2) * math.cos(lon - lon2)
    return 6371 * math.acos(max(-1, min(1, dot)))


def test_exposure_equals_all_pairs(spark):
    """Made-up points at the equator, a pole and the 180th meridian."""
    spots = [(0.0, 179.9), (0.0, -179.9), (0.3, 179.99), (89.9, 10.0), (89.9, -170.0), (89.5, 60.0), (45.0, 7.0), (45.4, 7.0), (45.5, 7.0)]
    events = [(i, "A", "R", "C", lat, lon, float(i), 2000 + i) for i, (lat, lon) in enumerate(spots * 2)]
    events += [(99, "A", "R", "C", None, 7.0, 5.0, 2050)]
    towns = [(i, "B", f"p{i}", None, lat, lon) for i, (lat, lon) in enumerate([*spots, spots[0], (-30.0, 0.0)])]
    got = {r.place_id: r[3:] for r in places.place_exposure(spark.createDataFrame(events, EVENTS), spark.createDataFrame(towns, PLACES)).collect()}
    for place_id, *_, lat, lon in towns:
        near = [e for e in events if e[4] is not None and kilometres((lat, lon), e[4:6]) <= 50]
        assert got[place_id] == (len(near), sum(e[6] for e in near), max((e[7] for e in near), default=None))


def test_members_find_their_place(spark):
    """Made-up places: two of one name, one known by another name."""
    towns = [
        (1, "A", "Évora", None, 10.0, 10.0),
        (2, "A", "Évora", [], 20.0, 20.0),
        (3, "A", "Newtown", ["Old Town", None], 30.0, 30.0),
    ]
    cases = [
        ((" ÉVORA ", 10.1, 10.0), 1),
        (("évora", 20.0, 20.1), 2),
        (("Evora", 10.0, 10.0), None),
        (("Évora", 15.0, 15.0), None),
        (("Évora", None, None), None),
        (("old town", None, 30.0), 3),
        (("OLD TOWN", 30.0, 30.0), 3),
        ((None, 30.0, 30.0), None),
    ]
    events = [(i, "A", "R", *case, 0.0, 2000) for i, (case, _) in enumerate(cases)] + [(50, "B", "R", "Newtown", 30.0, 30.0, 0.0, 2000)]
    gazetteer = spark.createDataFrame(towns, PLACES)
    members = places.location_places(spark.createDataFrame(events, EVENTS), gazetteer)
    assert members.count() == len(events)
    found = [place for _, place in cases if place]
    got = {r.place_id: (r.location_count, r.incident_count) for r in places.dim_place(members, gazetteer).collect()}
    assert got == {p: (found.count(p), found.count(p)) for p in set(found)}


def test_rollback_brings_the_older_tables_back(spark, sf0001):
    rows = jobs.snapshot_rollback(spark, sf0001).collect()
    assert len(rows) == len(jobs.SNAPSHOT_TABLES)
    assert all(r.live_rows == (r.older_rows or r.newer_rows) for r in rows)
    assert {r.table_name: r.newer_rows > r.older_rows for r in rows}["fact_attacks"]


def test_dashboard_reports_the_new_predictions(spark, sf0001):
    rows = {r.report: r.row_count for r in jobs.dashboard_refresh(spark, sf0001).collect()}
    store = jobs.TableStore.for_source(spark, sf0001, area="dashboard_refresh")
    forecast = store.read("predictions")
    assert len(rows) == 9 and store.exists("reports/model_win_share")
    assert rows["ranked_predictions"] == rows["prediction_detail"] == forecast.count() > 0
    assert store.read("reports/ranked_predictions").select("country_name").exceptAll(forecast.select("country_name")).isEmpty()
