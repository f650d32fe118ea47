"""Scalar Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.functions import values as V
from solarlens.functions.weights import erythemal, wavelength_from_key, wavelength_key


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_latest_issue_examples(spark):
    fetched = [dt.datetime(2020, 6, 15, 1, 59), dt.datetime(2020, 6, 15, 2, 0), dt.datetime(2020, 6, 15, 4, 59),
               dt.datetime(2020, 6, 15, 23, 10), dt.datetime(2020, 1, 1, 0, 0)]
    got = _one(spark, fetched, "t timestamp_ntz", T.latest_issue)
    assert got == [dt.datetime(2020, 6, 14, 23, 30), dt.datetime(2020, 6, 15, 2, 30), dt.datetime(2020, 6, 15, 2, 30),
                   dt.datetime(2020, 6, 15, 23, 30), dt.datetime(2019, 12, 31, 23, 30)]


def test_hour24_rolls_over(spark):
    got = _one(spark, ["2019-12-31 24:00", "2020-02-28 24:00", "2020-06-01 13:45", "2020-06-01", None, "bad"],
               "s string", T.datehour_hour24)
    assert got == [dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2020, 2, 29, 0, 0), dt.datetime(2020, 6, 1, 13, 0),
                   None, None, None]
    compact = _one(spark, ["2019123124", "2020060101", "20200601", None], "s string", T.compact_hour24)
    assert compact == [dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2020, 6, 1, 1, 0), None, None]


def test_season_of_month(spark):
    got = _one(spark, [1, 3, 5, 6, 8, 9, 11, 12, 0, -4, 13, None], "m int", T.season)
    assert got == [3, 0, 0, 1, 1, 2, 2, 3, 3, 3, -1, None]


def test_floor_minutes_and_clock(spark):
    assert _one(spark, ["07:29", "07:30", "23:59", "7:05", None], "t string",
                lambda c: T.floor_minutes(c, 30)) == ["07:00", "07:30", "23:30", "7:00", None]
    assert _one(spark, ["07:29", "00:09", "12:10"], "t string",
                lambda c: T.floor_minutes(c, 10)) == ["07:20", "00:00", "12:10"]
    # Clock texts as rendered on sunrise pages.
    assert _one(spark, ["07시 29분", "18시 05분", "no time", None], "t string",
                T.korean_clock) == ["07:29", "18:05", None, None]


def test_safe_casts(spark):
    assert _one(spark, ["3", " 3 ", "3.7", "-2", "x", "", None], "s string", V.to_int) == [3, 3, None, -2, None, None,
                                                                                            None]
    assert _one(spark, ["3.7", " -0.5 ", "1e3", "abc", "-", None], "s string", V.to_double) == [3.7, -0.5, 1000.0, None,
                                                                                                None, None]
    assert _one(spark, [3.7, -3.7, float("nan"), None], "x double", V.double_to_int) == [3, -3, None, None]
    assert _one(spark, ["12", "1.5", "a1", None], "s string", V.is_number) == [True, True, False, None]


def test_particulate_grades_inclusive_bounds(spark):
    pm10 = [0.0, 30.0, 30.1, 80.0, 150.0, 151.0, float("nan"), None]
    assert _one(spark, pm10, "x double", V.pm10_grade) == [1, 1, 2, 2, 3, 4, None, None]
    assert _one(spark, pm10, "x double", lambda c: V.pm10_grade(c, compat=True)) == [1, 1, 2, 2, 3, 0, 0, None]
    pm25 = [15.0, 15.5, 35.0, 75.0, 76.0]
    assert _one(spark, pm25, "x double", V.pm25_grade) == [1, 2, 2, 3, 4]


def test_row_wise_stats(spark):
    df = spark.createDataFrame([(1.0, 2.0, 6.0), (None, 2.0, 1.0)], "a double, b double, c double")
    cols = [F.col("a"), F.col("b"), F.col("c")]
    rows = df.select(V.row_sum(cols), V.row_mean(cols), V.row_max(cols), V.row_min(cols)).collect()
    assert tuple(rows[0]) == (9.0, 3.0, 6.0, 1.0)
    assert rows[1][0] is None and rows[1][1] is None


def test_angles(spark):
    got = _one(spark, ["37 30 00.0", "-10 30 00.0", "-0 30 00.0", "12 00 36"], "s string", V.dms_to_degrees)
    assert [round(v, 6) for v in got] == [37.5, -10.5, -0.5, 12.01]
    assert _one(spark, ["-10 30 00.0"], "s string", lambda c: V.dms_to_degrees(c, compat=True)) == [-9.5]
    assert _one(spark, [30.0, 90.0], "x double", V.zenith_from_altitude) == [60.0, 0.0]


def test_wavelength_keys_round_trip(spark):
    keys = _one(spark, [280.5, 280.0, 1000.25], "x double", wavelength_key)
    assert keys == ["280_5", "280_0", "1000_25"]
    assert _one(spark, keys, "s string", wavelength_from_key) == [280.5, 280.0, 1000.25]


def test_erythemal_branches(spark):
    got = _one(spark, [249.9, 250.0, 298.9, 299.0, 328.0, 329.0, 400.9, 401.0], "x double", erythemal)
    assert got[0] == 0.0 and got[1] == 1.0 and got[2] == 1.0
    assert abs(got[3] - 10 ** (0.094 * (298.0 - 299.0))) < 1e-12
    assert abs(got[5] - 10 ** (0.015 * (140.0 - 329.0))) < 1e-15
    assert got[7] == 0.0
