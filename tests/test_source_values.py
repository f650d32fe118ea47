"""Archives, replies, pages and stations read from small inputs with expected rows written by hand.

All files, replies and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.functions import values as V
from solarlens.operators import requests as RQ
from solarlens.operators.stations import geocode_stations, resolve_selectors
from solarlens.plans import archives as PA
from solarlens.plans import feeds
from solarlens.sources import archives as A
from solarlens.sources import pages as PG
from solarlens.sources import replies as R


def at(*parts):
    return dt.datetime(*parts)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def files(spark, contents):
    data = [(path, at(2020, 1, 1), len(content), bytearray(content)) for path, content in contents.items()]
    return spark.createDataFrame(data, "path string, modified_at timestamp_ntz, length long, content binary")


def test_surface_weather(spark, scratch_dir):
    header = "지점,일시,기온,누적강수량,풍향,풍속,현지기압,해면기압,습도,일사,일조\r\n".encode("euc-kr")
    body = b"108,2020-01-01 00:01,-3.5,0.0,270,1.2,1020.1,1030.2,45,,0\r\n108,2020-01-01 00:02,1\r\n\r\n108,2020-01-01 00:59,-2.5,0.2,280,2.2,1020.3,1030.2,47,0.1,60\r\n"
    source = files(spark, {"/archive/asos/108/2020/asos_108_20200101.csv": header + body})
    table = PA.load_asos_archive(source, f"{scratch_dir}/t", f"{scratch_dir}/bad")
    got = rows(table.select("station_code", "datetime", "temperature", "wind_speed", "humidity"))
    assert got == [("108", at(2020, 1, 1, 0, 1), -3.5, 1.2, 45.0), ("108", at(2020, 1, 1, 0, 59), -2.5, 2.2, 47.0)]
    assert [(r.line_no, r.line) for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == [(3, "108,2020-01-01 00:02,1")]
    hour, = PA.hourly_weather(table).collect()
    assert (hour.station_code, hour.hour, hour.n_rows, hour.mean_temperature, hour.max_accum_precipitation) == ("108", at(2020, 1, 1), 2, -3.0, 0.2)


def test_sky_archive_carries_the_month_down(spark):
    text = " format: day,hour,value Start : 20200101 \n1,0300,2\n1,0600,2.000000\n31,0900,1\n30,x,1\n format: day,hour,value Start : 20200201 \n1,0300,4\n30,0300,1\n,,\n2,0300,3\n"
    found = A.sky_rows(files(spark, {"/archive/sky/108/sky_108_2020.csv": text.encode()}))
    assert rows(found) == [("108", at(2020, 1, 1, 3), 2), ("108", at(2020, 1, 1, 6), 2), ("108", at(2020, 1, 31, 9), 1), ("108", at(2020, 2, 1, 3), 4)]


def test_uva_and_uvb_meet_by_hour(spark):
    found = A.merge_uvab(A.uvab_rows(files(spark, {
        "/archive/uvab/013/2020/013_UVA_01.csv": b"time,sum,max\n2020010112,1.5,0.5\n2020010113,-,-\n2020010124,2.5,0.7\n",
        "/archive/uvab/013/2020/013_UVB_01.csv": b"time,sum,max\n2020010112,0.1,0.01\n2020010114,0.2,0.02\n2020010115,0.3,0.03\n",
    })))
    # The last hour of each file is always written as 23.
    expected = [("013", "2020-01-01 12", 1.5, 0.5, 0.1, 0.01), ("013", "2020-01-01 14", None, None, 0.2, 0.02), ("013", "2020-01-01 23", 2.5, 0.7, 0.3, 0.03)]
    assert rows(found) == expected
    assert rows(PA.daily_uv_totals(found)) == [("013", "2020-01-01", 4.0, pytest.approx(0.6), 0.7, 0.03)]


def test_sunrise_lines(spark):
    found = A.sunrise_rows(files(spark, {"/archive/sunrise/a.csv": b"2020-01-01,07:47,12:36,17:24\n\nbad line\n2020-13-01,a,b,c\n"}))
    assert rows(found) == [(None, "a", "b", "c"), (dt.date(2020, 1, 1), "07:47", "12:36", "17:24")]


WORKBOOK_ROW = "path string, modified_at timestamp_ntz, row_pos int, station_name string, datetime timestamp_ntz, " + ", ".join(f"{c} double" for c in PA.POLLUTANTS)


def test_final_values_are_stored_once(spark, scratch_dir):
    table, n = f"{scratch_dir}/hourly", len(PA.POLLUTANTS)
    hourly = [("a", at(2020, 1, 31, 23), *[1.0] * n, 50, "realtime"), ("a", at(2020, 2, 1), *[2.0] * n, 60, "realtime"), ("b", at(2020, 3, 1), *[3.0] * n, None, "realtime")]
    PA.by_month(spark.createDataFrame(hourly, PA.HOURLY_SCHEMA.removesuffix(", month string"))).write.partitionBy("month").parquet(table)
    early, late = at(2020, 5, 1), at(2020, 6, 1)
    records = spark.createDataFrame([
        ("p", early, 1, "a ", at(2020, 2, 1), *[7.0] * n), ("o", late, 1, "a", at(2020, 2, 1), *[8.0] * n), ("o", late, 2, "a", at(2020, 2, 1), *[None] * n),
        ("o", late, 3, "c", at(2020, 2, 1), *[9.0] * n), ("o", late, 4, "c", None, *[9.0] * n)], WORKBOOK_ROW)
    expected = sorted([hourly[0], ("a", at(2020, 2, 1), *[None] * n, 60, "final"), hourly[2], ("c", at(2020, 2, 1), *[9.0] * n, None, "final")], key=repr)
    listing = lambda: {os.path.join(folder, x) for folder, _, names in os.walk(table) for x in names}
    assert rows(PA.upsert_final(spark, table, records)) == expected
    before = listing()
    assert rows(PA.upsert_final(spark, table, records)) == expected and listing() == before
    # Without those workbooks later, what they made final stays so.
    assert rows(PA.upsert_final(spark, table, records.limit(0))) == expected


def test_air_quality_reply(spark):
    item = {"dataTime": "2019-12-31 24:00", "khaiGrade": "2", "khaiValue": "61", "no2Value": "0.02", "coValue": "-", "o3Value": "x", "so2Value": "0.004", "pm10Value": "35", "pm25Value": "17"}
    bodies = [(200, json.dumps({"list": [item, item | {"dataTime": "2019-12-31 23:00", "pm10Value": "40"}], "parm": {"stationName": "Town"}})),
              (200, '{"list": []}'), (500, "<xml/>"), (504, None), (200, "not json")]
    replies = spark.createDataFrame([(i, "Asked", "daily", at(2020, 1, 1), *x) for i, x in enumerate(bodies)], "reply_id long, station_name string, term string, fetched_at timestamp_ntz, status int, body string")
    found = R.flatten_airq(replies)
    common = ("Town", "daily", at(2020, 1, 1))
    assert rows(found) == [(0, 0, *common, at(2020, 1, 1), 2, 61, 0.02, None, None, 0.004, 35.0, 17.0), (0, 1, *common, at(2019, 12, 31, 23), 2, 61, 0.02, None, None, 0.004, 40.0, 17.0)]
    latest, = feeds.latest_reading_per_station(found).collect()
    assert (latest.station, latest.datehour, latest.pm10) == ("Town", at(2020, 1, 1), 35.0)
    assert {r.reply_id: r.reason for r in R.airq_reply_status(replies).where("not accepted").collect()} == {2: "status 500", 3: "status 504", 4: "body is not JSON"}


def test_uv_index_reply(spark):
    series = [{"uvb_date": "201909061200", "site_code": "13", "tuvi": "5.1"}, {"uvb_date": "201909061210", "site_code": "13", "tuvi": ""}, {"uvb_date": "soon", "site_code": "13", "tuvi": "1"}]
    replies = spark.createDataFrame([(1, "013", "10min", at(2019, 9, 6, 12, 17), json.dumps({"timeseries": series}))], "reply_id long, station_code string, term string, fetched_at timestamp_ntz, body string")
    found = R.flatten_uvi(replies)
    assert rows(found.select("pos", "station_code", "date", "time", "slot_at", "tuvi")) == [
        (0, "013", "2019-09-06", "12:00", at(2019, 9, 6, 12), 5.1), (1, "013", "2019-09-06", "12:10", at(2019, 9, 6, 12, 10), None), (2, "013", None, None, None, 1.0)]
    assert [r.pos for r in feeds.current_slot_only(found).collect()] == [1]
    assert rows(feeds.daily_peaks(found)) == [("013", "2019-09-06", 5.1, "12:00", 1, 5.1), (("013", None, 1.0, None, 1, 1.0))]


def test_forecast_pivot(spark):
    names = ("baseDate", "baseTime", "fcstDate", "fcstTime", "category", "fcstValue")
    items = [("20200101", "0500", "20200101", "0900", "SKY", "1"), (20200101, 500, 20200101, 900, "T3H", -4), ("20200101", "0500", "20200101", "0900", "SKY", "3"), ("20200101", "0500", "20200101", "1200", "R06", "0")]
    body = json.dumps({"response": {"body": {"items": {"item": [dict(zip(names, x)) for x in items]}}}})
    replies = spark.createDataFrame([(1, "here", at(2020, 1, 1, 6), body)], "reply_id long, address string, fetched_at timestamp_ntz, body string")
    found = R.pivot_forecast(R.forecast_items(replies), ["reply_id", "issue_at", "target_at"]).select("issue_at", "target_at", "SKY", "T3H", "POP")
    assert rows(found) == [(at(2020, 1, 1, 5), at(2020, 1, 1, 12), None, None, None), (at(2020, 1, 1, 5), at(2020, 1, 1, 9), "3", "-4", None)]


def test_rendered_pages(spark):
    cells = "<td>165 30 00.0</td><td>36 15 00.0</td><td>21 21 00.0</td><td>-15 24 00.0</td>"
    table = '<div id="sun-height-table"><table><tbody>{}</tbody></table></div>'
    clock = '<span class="sunrise">07시 29분</span><span class="culmination">12시 45분</span><span class="sunset">18시 02분</span><span class="sunrise">-</span>'
    pages = spark.createDataFrame([
        (1, "here", "angle_hourly", at(2020, 2, 7, 5, 5), table.format(f"<tr><td>12</td>{cells}</tr>")), (2, "here", "angle_minutely", at(2020, 2, 7, 14, 19, 30), table.format(f"<tr>{cells}</tr>")),
        (3, "here", "riseset", at(2020, 2, 7), clock), (4, "here", "riseset", at(2020, 2, 8), "error"), (5, "here", "angle_hourly", at(2020, 2, 7), "error")],
        "page_id long, address string, kind string, requested_at timestamp_ntz, html string")
    angles = tuple(map(pytest.approx, (165.5, 36.25, 53.75, 21.35, -15.4)))
    assert rows(PG.sun_positions(pages)) == [(1, "here", at(2020, 2, 7, 12), *angles), (2, "here", at(2020, 2, 7, 14, 19), *angles)]
    assert rows(PG.rise_set_times(pages)) == [(3, "here", dt.date(2020, 2, 7), "07:29", "12:45", "18:02")]


STATION = "station_id long, kind string, station_code string, location string, name string, address string"


def test_stations_by_selector_and_place(spark):
    stations = spark.createDataFrame([(1, "airq", "1", "x", "Old town ", "road 1"), (2, "airq", "2", "x", "New town", "road 2"), (3, "uv", "013", "x", "Old town", None)], STATION)
    selectors = spark.createDataFrame([("all:uv",), ("group:New town, Old town",), ("nearest",), ("New town",), ("nowhere",)], "selector string")
    aliases = spark.createDataFrame([("nearest", "New town")], "alias string, name string")
    found = {(r.selector, r.station_id) for r in resolve_selectors(stations, selectors, aliases).collect()}
    assert found == {("all:uv", 3), ("nearest", 2), ("New town", 2), *[("group:New town, Old town", i) for i in (1, 2, 3)]}

    place = lambda x, y: {"address_name": "", "x": x, "y": y}
    documents = [[{"road_address": place("127.1", "37.1"), "address": place("1", "1")}], [{"road_address": None, "address": place("127.2", "37.2")}], []]
    replies = spark.createDataFrame([(i, address, at(2020, 1, day), json.dumps({"documents": documents[k]})) for i, (address, day, k) in enumerate([("road 1", 1, 1), ("road 1", 2, 0), ("road 2", 1, 1), ("road 2", 1, 2)])],
                                    "reply_id long, address string, fetched_at timestamp_ntz, body string")
    assert {r.station_id: (r.lat, r.lon) for r in geocode_stations(stations, replies).collect()} == {1: (37.1, 127.1), 2: (None, None), 3: (None, None)}


def test_calendars(spark):
    sites = spark.createDataFrame([(1,)], "station_id long")
    assert RQ.daily_calendar(sites, dt.date(2020, 2, 28), dt.date(2020, 3, 1)).count() == 3
    minutes = [r["at"] for r in RQ.minute_calendar(sites, at(2020, 2, 28, 23, 58), at(2020, 2, 29, 0, 1)).collect()]
    assert sorted(minutes) == [at(2020, 2, 28, 23, 58), at(2020, 2, 28, 23, 59), at(2020, 2, 29), at(2020, 2, 29, 0, 1)]


def test_text_keys(spark):
    row, = spark.createDataFrame([("2020-02-07 13:05", "2020-02-07", "13:05", "201909061210", 2.0)], "dt string, d string, t string, stamp string, power double").select(
        T.date_part(F.col("dt")), T.time_part(F.col("dt")), T.hour_of_dt(F.col("dt")), T.hour_of_time(F.col("t")), T.minute_of_time(F.col("t")), T.drop_last3(F.col("d")),
        T.date_and_time_to_dt(F.col("d"), F.col("t")), *T.compact_to_date_and_time(F.col("stamp")), T.compact_to_dh(F.lit("2019090624")),
        V.power_to_minute_energy(F.col("power")), V.join_names(F.lit("Region"), F.lit("town"))).collect()
    assert tuple(row) == ("2020-02-07", "13:05", 13, 13, 5, "2020-02", "2020-02-07 13:05", "2019-09-06", "12:10", "2019-09-06 24", 120.0, "Region town")
