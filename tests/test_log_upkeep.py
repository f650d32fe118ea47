"""Gaps of the log, filling them, versions of the hourly table and copies that replacements leave."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import bag, duckdb_rows, spark_rows
from solarlens.plans import log_upkeep as U
from solarlens.plans.pm_log import hourly_latest
from solarlens.sinks import tables

LOG = "station string, datehour string, khaiGrade string, khaiValue string, no2 string, co string, o3 string, so2 string, pm10 string, pm25 string, logged_at timestamp_ntz"
LATEST = dt.datetime(2020, 6, 30, 23)


def log_of(spark, hours, pm10="30", logged_at=dt.datetime(2020, 7, 1)):
    rows = [(station, f"{at:%Y-%m-%d %H}", "1", "50", "0.01", "0.4", "0.03", "0.003", pm10, "9", logged_at) for station, at in hours]
    return spark.createDataFrame(rows, LOG)


def hour(back):
    return LATEST - dt.timedelta(hours=back)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (U.pm_log_backfill_plan, U.PM_LOG_BACKFILL_PLAN_SQL), (U.pm_pollution_episodes, U.PM_POLLUTION_EPISODES_SQL),
    (U.pm_station_monthly_grades, U.PM_STATION_MONTHLY_GRADES_SQL)])
def test_matches_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    found = bag(spark_rows(job(spark, root)))
    assert found and found == bag(duckdb_rows(root, ["pm_log"], sql))


def test_gaps_and_their_terms(spark):
    # b falls silent 24 hours before the end; c 25; d 743; e 744; f 2231 and g 2232 hours before it.
    silent = {"b": 24, "c": 25, "d": 743, "e": 744, "f": 2231, "g": 2232}
    hours = [("a", hour(x)) for x in (0, 1, 4, 5, 9)] + [(station, hour(back + 1)) for station, back in silent.items()]
    rows = {(r.station, r.gap_start, r.gap_end, r.n_hours, r.term) for r in U.backfill_plan(log_of(spark, hours + hours)).collect()}
    terms = {"b": "daily", "c": "month", "d": "month", "e": "3month", "f": "3month", "g": None}
    expected = {(s, hour(back), LATEST, back + 1, terms[s]) for s, back in silent.items()}
    assert rows == expected | {("a", hour(3), hour(2), 2, "daily"), ("a", hour(8), hour(6), 3, "daily")}


def test_filling_takes_the_latest_reply_and_adds_once(spark, scratch_dir):
    table = f"{scratch_dir}/log"
    log_of(spark, [("a", hour(x)) for x in (0, 3, 6)] + [(" b", hour(1))]).write.parquet(table)
    item = "reply_id long, pos int, station string, fetched_at timestamp_ntz, datehour timestamp_ntz, khai_grade int, khai_value int, no2 double, co double, o3 double, so2 double, pm10 double, pm25 double"
    day = lambda n: dt.datetime(2020, 7, n)

    def reading(reply_id, pos, station, fetched, at, pm10):
        return (reply_id, pos, station, fetched, at, 1, 50, 0.1, 0.1, 0.1, None, pm10, 5.0)

    items = spark.createDataFrame([
        reading(1, 0, "a", day(1), hour(1), 10.0), reading(2, 1, "a ", day(2), hour(1), None), reading(2, 0, "a", day(2), hour(1), 12.0),
        reading(3, 0, "a", day(2), hour(2), 13.0), reading(4, 0, "a", day(2), hour(2), 14.0), reading(5, 0, "a", day(3), hour(3), 99.0),
        reading(6, 0, "a", day(3), hour(7), 99.0), reading(7, 0, "b", day(3), hour(0), 20.0), reading(8, 0, "unknown", day(3), hour(0), 99.0),
        reading(9, 0, "a", day(3), None, 99.0)], item)
    added = {(r.station, r.datehour, r.pm10, r.reply_id) for r in U.fill_log(spark, table, items, f"{scratch_dir}/left").collect()}
    assert added == {("a", hour(1), 12.0, 2), ("a", hour(2), 14.0, 4), ("b", hour(0), 20.0, 7)}
    left = [(r.station, r.gap_start, r.gap_end) for r in spark.read.parquet(f"{scratch_dir}/left").collect()]
    assert left == [("a", hour(5), hour(4))]
    stored = spark.read.parquet(table).count()
    assert U.fill_log(spark, table, items, f"{scratch_dir}/left").count() == 0
    assert spark.read.parquet(table).count() == stored == 7


def test_versions_follow_the_loads(spark, sf001, scratch_dir):
    log = spark.read.parquet(f"{sf001}/pm_log.parquet")
    table = tables.VersionedTable(spark, f"{scratch_dir}/hourly")
    early = log.where("logged_at < timestamp_ntz'2020-01-01 00:00:00'")
    U.publish_loads(early, table)
    assert table.versions() == ["2019-04-01", "2019-07-01", "2019-10-01"]
    reader = table.read("2019-10-01")
    held = bag(spark_rows(reader))
    U.publish_loads(log, table)
    after = table.versions()
    assert len(after) == 3 and after[-1] >= "2020-10-01" and sorted(os.listdir(table.path)) == [f"version-{x}" for x in after]
    assert bag(spark_rows(U.typed_readings(table.read(after[-1])))) == bag(spark_rows(hourly_latest(log)))
    U.publish_loads(log, table)
    assert table.versions() == after and held

    # Another job publishes: versions it didn't write itself stay, and their readers go on.
    other = tables.VersionedTable(spark, table.path)
    reader = table.read(after[0])
    other.publish("2999-01-01", table.read(after[-1]))
    assert reader.count() and other.versions() == [*after, "2999-01-01"]


def test_a_standing_job_keeps_two_replaced_copies(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    for i in range(6):
        tables.replace_partitions(spark, table, spark.range(i + 1).withColumn("day", F.lit("x")), "day")
    copies = [x for x, _, files in os.walk(f"{table}/_replaced") if any(f.endswith(".parquet") for f in files)]
    # The first one appeared with the table itself and is kept, too.
    assert len(copies) == tables.KEPT_COPIES + 1
    assert spark.read.parquet(table).count() == 6
