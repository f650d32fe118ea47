"""Forecasts against observations, and the UV index one hour ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solarlens.plans import forecasts as P
from solarlens.plans.feeds import uvi_slot_table

NOON = dt.datetime(2020, 6, 15, 12)


def later(hours, start=NOON):
    return start + dt.timedelta(hours=hours)


def test_verification_by_lead_time(spark):
    items = [
        (1, "a", NOON, 0, NOON, later(3), "T3H", "20"),
        (1, "a", NOON, 1, NOON, later(3), "T3H", "22"),  # the last item of a reply counts
        (2, "a", later(1), 0, NOON, later(3), "T3H", "n/a"),  # no number: the earlier reply holds
        (3, "a", NOON, 0, NOON, later(3), "SKY", "1"),
        (4, "a", NOON, 0, NOON, later(3), "SKY", "3"),  # fetched together: the greater reply_id
        (4, "b", NOON, 0, NOON, later(3), "T3H", "10"),  # no station has this address
        (4, "a", NOON, 2, NOON, later(6), "REH", "50"),  # nothing was observed then
        (4, "a", NOON, 3, NOON, later(3), "POP", "50"),
        (4, "a", NOON, 4, None, later(3), "T3H", "50"),
    ]
    items = spark.createDataFrame(items, "reply_id long, address string, fetched_at timestamp_ntz, pos int, issue_at timestamp_ntz, target_at timestamp_ntz, category string, value string")
    sky = spark.createDataFrame([("1", later(3), 4), ("1", later(3), 4), ("2", later(3), 1), ("9", later(3), 1)], "station_code string, datehour timestamp_ntz, sky int")
    weather = spark.createDataFrame([("1", later(3), 25.0, None, 1.0), ("2", later(3), None, 40.0, None), ("1", later(3.5), 99.0, 1.0, 1.0)],
                                    "station_code string, datetime timestamp_ntz, temperature double, humidity double, wind_speed double")
    places = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", "2"), (None, "9")], "address string, station_code string")
    found = P.verify_forecasts(P.forecast_numbers(items), P.observed_numbers(sky, weather), places)
    assert {tuple(r) for r in found.collect()} == {
        ("T3H", 180, 2, 1, 22.0, 25.0, 3.0), ("SKY", 180, 1, 1, 3.0, 3.0, 0.0), ("REH", 360, 1, 0, None, None, None)}


SLOTS = "station_code string, slot_at timestamp_ntz, tuvi double"


def test_hour_ahead_follows_the_learned_course(spark):
    # Made up for the test: at noon the index doubles within an hour, at 23:30 there is no later hour on that date.
    rows = [(str(s), later(h, NOON.replace(day=d)), float(s * (1 + h))) for s in (1, 2, 3) for d in range(1, 29) for h in (0, 1)]
    rows += [("1", dt.datetime(2020, 6, 25, 23, 30), 1.0), ("1", dt.datetime(2020, 6, 26, 0, 30), 1.0), ("1", later(0, NOON.replace(day=29)), 5.0), ("1", later(1, NOON.replace(day=29)), None)]
    rows += [("new", later(-4, NOON.replace(day=d)), 0.5) for d in (21,)] + [("new", later(-3, NOON.replace(day=21)), 0.7)]
    found = P.hour_ahead(spark.createDataFrame(rows, SLOTS).repartition(3)).collect()
    noon = [r for r in found if r.slot_at.hour == 12]
    assert len(noon) == 3 * 8 and len(found) == len(noon) + 1
    assert [r.predicted for r in noon] == pytest.approx([r.tuvi_later for r in noon], abs=0.05)
    (unlearned,) = [r for r in found if r.station_code == "new"]
    assert (unlearned.tuvi_now, unlearned.tuvi_later, unlearned.predicted) == (0.5, 0.7, 0.5)


def test_hour_ahead_beats_no_change_and_sees_no_later_value(spark, sf001):
    slots = uvi_slot_table(spark, sf001)
    found = {(r.station_code, r.slot_at): r for r in P.hour_ahead(slots).collect()}
    error = sum(abs(r.predicted - r.tuvi_later) for r in found.values())
    assert len(found) >= 500 and error < 0.2 * sum(abs(r.tuvi_now - r.tuvi_later) for r in found.values())
    assert all(r.predicted >= 0 for r in found.values())
    # Other values after noon of held-out dates leave the forecasts made by noon as they are.
    afternoon = (F.dayofmonth("slot_at") >= P.FIRST_HELD_OUT_DAY) & (F.hour("slot_at") > 12)
    altered = slots.withColumn("tuvi", F.when(afternoon, F.col("tuvi") * 3 + 1).otherwise(F.col("tuvi")))
    for r in P.hour_ahead(altered).collect():
        if r.slot_at.hour <= 12:
            assert r.predicted == pytest.approx(found[r.station_code, r.slot_at].predicted)


def test_hour_ahead_of_nothing(spark):
    assert P.hour_ahead(spark.createDataFrame([], SLOTS)).count() == 0
