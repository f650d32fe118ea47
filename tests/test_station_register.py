"""The station register and what is looked up through it."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from solarlens.operators.stations import nearest_places, station_register
from solarlens.plans.light_context import index_by_grade


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def test_nearest_places_like_a_search_of_all(spark):
    draw = random.Random(5)
    anywhere = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    town = [(37.5 + draw.gauss(0, 0.2), 127 + draw.gauss(0, 0.2)) for _ in range(60)]
    places = [(*p, i, f"c{i}") for i, p in enumerate(anywhere[:30] + town[:30])] + [(None, 1.0, 99, "x"), (0.0, None, 98, "y")]
    points = anywhere[30:] + town[30:] + [(89.9, 10.0), (0.1, 179.99), (None, 1.0)]
    found = nearest_places(spark.createDataFrame(points, "lat double, lon double"),
                           spark.createDataFrame(places, "lat double, lon double, place_id long, place_code string")).collect()
    assert len(found) == len(points) - 1
    for r in found:
        distance, place = min((km((r.lat, r.lon), p[:2]), p[2]) for p in places[:-2])
        assert r.place_id == place and r.distance_km == pytest.approx(distance, abs=1e-3)


def test_ties_and_no_places(spark):
    points = spark.createDataFrame([(1.0, 1.0), (5.0, 5.0)], "lat double, lon double")
    schema = "lat double, lon double, place_id long, place_code string"
    # Two places in one spot, and two equally far to the north and the south.
    places = spark.createDataFrame([(1.0, 1.0, 8, "b"), (1.0, 1.0, 7, "c"), (5.1, 5.0, 4, "n"), (4.9, 5.0, 3, "s")], schema)
    found = {r.lat: (r.place_code, r.distance_km) for r in nearest_places(points, places).collect()}
    assert found == {1.0: ("c", 0.0), 5.0: ("s", pytest.approx(11.12, abs=0.01))}
    assert nearest_places(points, spark.createDataFrame([], schema)).count() == 0


def test_register_lists_every_station_once(spark):
    stations = spark.createDataFrame([
        (5, "uv", "roof", "001", " Roof ", "A B C"), (3, "uv", "roof", "001", "Old roof", "A B X"), (4, "airq", "air", "001", "Air", "A B C"),
        (6, "airq", "far", "002", "Far", None), (7, "asos", "none", "003", "None", "nowhere")],
        "station_id long, kind string, location string, station_code string, name string, address string")
    # Address replies made up for the test.
    body = '{"documents": [{"road_address": {"y": "%s", "x": "%s"}}]}'
    replies = spark.createDataFrame([(1, "A B C", dt.datetime(2020, 1, 1), body % (37.0, 127.0)), (2, "A B X", dt.datetime(2020, 1, 1), body % (37.0, 127.1))],
                                    "reply_id long, address string, fetched_at timestamp_ntz, body string")
    nodes = spark.createDataFrame([("1", None, 1, "A", None, None), ("2", "1", 2, "B", None, None), ("3", "2", 3, "C", 60, 120)],
                                  "node_code string, parent_code string, level int, name string, nx int, ny int")
    found = {(r.kind, r.station_code): tuple(r)[2:] for r in station_register(stations, replies, nodes).collect()}
    assert found == {
        ("uv", "001"): (3, 2, "Old roof", "A B X", 37.0, 127.1, 63, 111, "001", pytest.approx(8.88, abs=0.01)),
        ("airq", "001"): (4, 1, "Air", "A B C", 37.0, 127.0, 60, 120, None, None),
        ("airq", "002"): (6, 1, "Far", None, None, None, 63, 111, None, None),
        ("asos", "003"): (7, 1, "None", "nowhere", None, None, 63, 111, None, None)}


def test_index_by_grade_counts_each_slot_once(spark):
    at = lambda hour, minute=0: dt.datetime(2020, 7, 1, hour, minute)
    slots = spark.createDataFrame([("1", at(12), 4.0), ("1", at(12, 10), 6.0), ("1", at(12, 20), None), ("1", at(13), 9.0), ("2", at(12), 7.0), ("1", at(14), 1.0)],
                                  "station_code string, slot_at timestamp_ntz, tuvi double")
    register = spark.createDataFrame([("uv", "1", "U", "9"), ("uv", "2", "V", None), ("airq", "9", "Air", None), ("asos", "1", "W", "9")],
                                     "kind string, station_code string, name string, nearest_airq string")
    air = spark.createDataFrame([("Air", at(12), 20.0, 1), ("Air", at(13), None, None), ("Other", at(14), 20.0, 1)],
                                "station string, datehour timestamp_ntz, pm10 double, pm10_grade int")
    assert [tuple(r) for r in index_by_grade(slots, register, air).collect()] == [("1", 1, 12, 1, 2, 5.0, 20.0)]
