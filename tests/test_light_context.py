"""Light measurements set against clear days, the UV network, the sun and the air."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from solarlens.operators.reference import mean_spectra
from solarlens.plans import archives
from solarlens.plans import light_context as C
from solarlens.plans.pm_log import pm_grades
from solarlens.plans.spectra import valid_entries_with_metrics

DAY = dt.datetime(2019, 6, 24)
SPECTRUM = "array<struct<wl: double, ird: double>>"


def at(hour, minute=0, second=0, day=DAY):
    return day + dt.timedelta(hours=hour, minutes=minute, seconds=second)


def test_mean_spectra_over_mixed_grids(spark):
    fine, coarse = [300 + i / 2 for i in range(9)], [300.0 + i for i in range(5)]
    rows = [("x" if i % 3 else "y", [(w, (i * 7 + w) % 5 - 1.0) for w in (fine if i % 2 else coarse)]) for i in range(40)]
    rows += [("x", []), ("z", []), ("x", None), ("x", [(-1.0, 2.0)]), (None, [(1.0, 2.0)])]
    sums = defaultdict(list)
    for key, spectrum in rows:
        for wl, ird in spectrum or []:
            sums[key, wl].append(ird)
    found = mean_spectra(spark.createDataFrame(rows, f"k string, spectrum {SPECTRUM}").repartition(3), ["k"]).collect()
    assert {(r.k, r.wl): (r.n, pytest.approx(r.mean_ird)) for r in found} == {k: (len(v), sum(v) / len(v)) for k, v in sums.items()}


def test_reference_spectra_take_clear_days_by_half_hour(spark):
    spectrum = [(300.0, 1.0), (301.0, -1.0)]
    rows = [(at(9, 59), spectrum), (at(9, 30), [(300.0, 3.0)]), (at(10), spectrum), (at(9, 45, day=dt.datetime(2019, 6, 25)), spectrum), (None, spectrum)]
    entries = spark.createDataFrame(rows, f"measured_at timestamp_ntz, spectrum {SPECTRUM}")
    found = sorted(tuple(r) for r in C.reference_spectra(entries).collect())
    assert found == [(1, "09:30", 300.0, 2, 2.0), (1, "09:30", 301.0, 1, -1.0), (1, "10:00", 300.0, 1, 1.0), (1, "10:00", 301.0, 1, -1.0)]
    calendar = spark.createDataFrame([(dt.date(2019, 6, 25),)], "date date")
    assert C.reference_spectra(entries, calendar).count() == 2


def test_site_against_network(spark):
    metrics = spark.createDataFrame(
        [("roof", at(12, 19, 59), 4.0), ("roof", at(12, 10), 8.0), ("field", at(12, 10), None), ("field", at(12, 20), 1.0), ("field", None, 9.0)],
        "site string, measured_at timestamp_ntz, uvi double")
    slots = spark.createDataFrame([("1", at(12, 10), 3.0), ("2", at(12, 10), 6.0), ("3", at(12, 10), None), ("1", at(12, 30), 7.0)],
                                  "station_code string, slot_at timestamp_ntz, tuvi double")
    assert {tuple(r) for r in C.site_against_network(metrics, slots).collect()} == {
        ("roof", at(12, 10), 2, 6.0, 2, 4.5), ("field", at(12, 20), 1, 1.0, 0, None)}


def test_sun_position_of_the_latest_page(spark):
    slots = spark.createDataFrame([("1", at(12), 3.0), ("1", at(12, 10), 3.5), ("2", at(12), 4.0), ("3", at(12), None), ("4", at(12), 5.0)],
                                  "station_code string, slot_at timestamp_ntz, tuvi double")
    places = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("2", "a "), ("3", "a"), ("4", None)], "station_code string, address string")
    positions = spark.createDataFrame([(5, "a", at(12), 1.0, 60.0, 30.0), (7, "b", at(12), 2.0, 50.0, 40.0), (9, "b", at(12), 3.0, None, None),
                                       (6, "b", at(12), 4.0, 45.0, 45.0), (8, None, at(12), 4.0, 45.0, 45.0)],
                                      "page_id long, address string, datetime timestamp_ntz, azimuth double, altitude double, solar_zenith double")
    assert [tuple(r) for r in C.with_sun_position(slots, places, positions).collect()] == [("1", at(12), 3.0, 2.0, 50.0, 40.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_entry_keeps_its_row_beside_the_air(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    airq = spark.read.parquet(f"{root}/stations.parquet").where("kind = 'airq'").orderBy("station_id").first()
    air = {r.datehour: (r.pm10, r.pm25, r.pm10_grade, r.pm25_grade) for r in pm_grades(spark, root).where(F.col("station") == airq.name.strip()).collect()}
    entries = valid_entries_with_metrics(spark, root).select("file_id", "measured_at").collect()
    cut = {r.measured_at: r.measured_at and r.measured_at.replace(minute=0, second=0) for r in entries}
    expected = sorted((r.file_id, *(air.get(cut[r.measured_at]) or (None,) * 4)) for r in entries)
    found = [(r.file_id, r.pm10, r.pm25, r.pm10_grade, r.pm25_grade) for r in C.light_with_air_quality(spark, root).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_daily_dose(spark, scratch_dir):
    # A reply made up for the test: slots of UV index 4, 8 and nothing.
    items = ", ".join(f'{{"uvb_date": "20190624{t}", "site_code": "1", "tuvi": "{v}"}}' for t, v in (("1200", 4), ("1210", 8), ("1220", "")))
    body = f'{{"timeseries": [{items}]}}'
    replies = spark.createDataFrame([(i, "001", "10min", at(13), body) for i in (1, 2)], "reply_id long, station_code string, term string, fetched_at timestamp_ntz, body string")
    replies.write.parquet(f"{scratch_dir}/uvi_replies.parquet")
    (row,) = C.uvi_daily_dose(spark, scratch_dir).collect()
    assert tuple(row) == ("001", "2019-06-24", 2, pytest.approx(180.0))


def test_daylight_components(spark):
    draw = np.random.default_rng(3)
    grid = np.arange(380, 781, 5.0)
    shapes = np.array([np.ones(81), np.linspace(-1, 1, 81), np.cos(grid / 40)])
    made = draw.normal([1, 0.3, 0.1], [0.2, 0.1, 0.02], (60, 3)) @ shapes + draw.normal(0, 1e-3, (60, 81))
    spectrum = lambda values: [(379.5, 9.0), *reversed(list(zip(grid.tolist(), values.tolist()))), (785.0, 9.0)]
    # Near darkness, a missing sample and no samples don't count; a copy does.
    rows = [(spectrum(x),) for x in [*made, made[0]]] + [(spectrum(made[0] * 1e-3),), (spectrum(made[0])[:-2],), ([],), (None,)]
    found = C.reference.daylight_components(spark.createDataFrame(rows, f"spectrum {SPECTRUM}").repartition(3)).collect()
    vectors = np.array([*made, made[0]])
    vectors /= vectors.sum(axis=1, keepdims=True)
    cov = np.cov(vectors.T)
    parts = np.array([[r.value for r in sorted(found, key=lambda r: r.wl) if r.component == i] for i in range(4)])
    assert {r.n for r in found} == {61} and len(found) == 4 * 81
    assert parts[0] == pytest.approx(vectors.mean(axis=0), abs=1e-12)
    assert parts[1:] @ parts[1:].T == pytest.approx(np.eye(3), abs=1e-6)
    shares = {r.component: r.share for r in found}
    for i, value in enumerate(np.linalg.eigvalsh(cov)[::-1][:3], 1):
        assert np.abs(cov @ parts[i] - value * parts[i]).max() <= 1e-6 * value
        assert shares[i] == pytest.approx(value / np.trace(cov))
    few = spark.createDataFrame([(spectrum(made[i % 4]),) for i in range(20)], f"spectrum {SPECTRUM}")
    assert C.reference.daylight_components(few).count() == 0


def test_clear_days_of_the_sky_archive(spark, scratch_dir):
    hours = [("1", 24, 9, 1), ("1", 24, 12, 1), ("1", 24, 15, 1), ("1", 24, 18, 4), ("1", 25, 9, 1), ("1", 25, 12, 1), ("2", 24, 9, 1), ("2", 24, 12, 1), ("2", 24, 15, 1), ("2", 24, 15, 3), ("3", 24, 6, 1)]
    sky = spark.createDataFrame([(code, dt.datetime(2019, 6, day, hour), value) for code, day, hour, value in hours], "station_code string, datehour timestamp_ntz, sky int")
    days = archives.clear_days(sky.union(sky))
    found = sorted(tuple(r) for r in days.collect())
    assert found == [("1", dt.date(2019, 6, 24), 3, 3, 1, 1), ("1", dt.date(2019, 6, 25), 2, 2, 0, 0), ("2", dt.date(2019, 6, 24), 3, 2, 0, 1)]
    calendar = archives.write_calendar(days, "1", f"{scratch_dir}/calendar")
    entries = spark.createDataFrame([(at(9),), (at(9, day=dt.datetime(2019, 6, 25)),)], "measured_at timestamp_ntz")
    assert [r.measured_at for r in C.on_clear_days(entries, calendar).collect()] == [at(9)]
