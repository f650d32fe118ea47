"""Restartable loggers: input landed in two parts, the stream stopped and restarted from
its checkpoint in between, and the final table compared with the same rule applied to
the whole input at once."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import bag, spark_rows
from solarlens.operators.spectral import light_metrics_table
from solarlens.plans.spectra import spectra_to_light_metrics
from solarlens.sources.replies import flatten_uvi
from solarlens.sources.spectra import parse_isd
from solarlens.streaming import loggers as L


def _land_in_two_parts(spark, source_table: str, folder: str, key: str):
    """Land a table as two Parquet files, returning a function that lands the second one.

    Part one holds the even keys, part two the odd keys and a repeat of one landed row.
    """
    df = spark.read.parquet(source_table)
    first = df.where(F.pmod(F.col(key), F.lit(2)) == 0)
    second = df.where(F.pmod(F.col(key), F.lit(2)) == 1).unionByName(first.limit(1))
    first.coalesce(1).write.mode("append").parquet(folder)

    def land_second():
        second.coalesce(1).write.mode("append").parquet(folder)

    return land_second


def _landing(scratch_dir: str) -> tuple[str, str, str]:
    landing = os.path.join(scratch_dir, "landing")
    return landing, os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")


def test_uvi_log_survives_restart(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    landing, table, checkpoint = _landing(scratch_dir)
    land_second = _land_in_two_parts(spark, f"{root}/uvi_replies.parquet", landing, "reply_id")
    L.log_uvi(spark, landing, table, checkpoint)
    land_second()
    L.log_uvi(spark, landing, table, checkpoint)
    L.log_uvi(spark, landing, table, checkpoint)

    got = spark.read.schema(L.UVI_TABLE_SCHEMA).parquet(table).select(
        "station_code", "slot_at", "date", "time", "tuvi")
    items = flatten_uvi(spark.read.parquet(f"{root}/uvi_replies.parquet")).where(F.col("slot_at").isNotNull())
    first = Window.partitionBy("station_code", "slot_at").orderBy("fetched_at", "reply_id", "pos")
    want = items.withColumn("_n", F.row_number().over(first)).where("_n = 1").select(
        "station_code", "slot_at", "date", "time", "tuvi")
    assert got.count() == got.select("station_code", "slot_at").distinct().count()
    assert bag(spark_rows(got)) == bag(spark_rows(want))
    months = {r.date[:7] for r in want.select("date").distinct().collect()}
    assert {name for name in os.listdir(table) if "=" in name} == {f"month={m}" for m in months}


def test_spectra_ingest_equals_batch(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    landing, table, checkpoint = _landing(scratch_dir)
    quarantine = os.path.join(scratch_dir, "quarantine")
    land_second = _land_in_two_parts(spark, f"{root}/spectra_files.parquet", landing, "file_id")
    L.ingest_spectra_stream(spark, landing, table, checkpoint, quarantine=quarantine)
    land_second()
    # A made-up file whose first line is not the ISD marker lands in a third part.
    files = spark.read.parquet(f"{root}/spectra_files.parquet")
    bad = files.limit(1).select(
        *[F.lit(-1).cast(files.schema[c].dataType).alias(c) if c == "file_id"
          else F.lit("/made/up/spectra/site/bad.ISD").alias(c) if c == "path"
          else F.lit(bytearray(b"not a spectrum\n")).alias(c) if c == "content"
          else F.col(c) for c in files.columns])
    bad.write.mode("append").parquet(landing)
    L.ingest_spectra_stream(spark, landing, table, checkpoint, quarantine=quarantine)

    got = spark.read.schema(L.SPECTRA_TABLE_SCHEMA).parquet(table)
    want = spectra_to_light_metrics(spark, root)
    want = want.unionByName(light_metrics_table(parse_isd(bad)).select(*want.columns))
    cols = want.columns
    assert got.count() == got.select("file_id").distinct().count()
    assert bag(spark_rows(got.select(*cols))) == bag(spark_rows(want.select(*cols)))
    invalid = {r.file_id for r in want.where(~F.col("valid")).collect()}
    assert -1 in invalid
    assert {r.file_id for r in spark.read.parquet(quarantine).collect()} == invalid


def test_append_batch_replay_replaces_the_batch(spark, scratch_dir):
    from solarlens.streaming.merge import append_batch

    schema = "file_id bigint, path string, day date"
    table = os.path.join(scratch_dir, "appended")
    one = spark.createDataFrame(
        [(1, "a", None), (2, "b", None), (2, "a", None), (3, "c", None)], "file_id bigint, path string, day string"
    ).withColumn("day", F.to_date(F.when(F.col("file_id") == 3, F.lit(None)).otherwise(F.lit("2020-06-01"))))
    append_batch(spark, table, one, ["file_id"], [F.col("path")], "day", schema, 0)
    append_batch(spark, table, one, ["file_id"], [F.col("path")], "day", schema, 0)  # a replay of batch 0
    two = spark.createDataFrame([(3, "z"), (4, "d")], "file_id bigint, path string").withColumn(
        "day", F.when(F.col("file_id") == 3, F.lit(None)).otherwise(F.to_date(F.lit("2020-06-02"))))
    append_batch(spark, table, two, ["file_id"], [F.col("path")], "day", schema, 1)
    rows = sorted(tuple(r) for r in spark.read.schema(schema).parquet(table).select("file_id", "path").collect())
    assert rows == [(1, "a"), (2, "a"), (3, "c"), (4, "d")]


# Replies below are made up for the tests.
def _airq_reply(reply_id, term, fetched_at, items, status=200):
    listed = [{"dataTime": at, "khaiGrade": "2", "khaiValue": "60", "no2Value": "0.01", "coValue": "0.4", "o3Value": "0.03",
               "so2Value": "-", "pm10Value": pm10, "pm25Value": "9"} for at, pm10 in items]
    return (reply_id, "Made-up town", term, dt.datetime.fromisoformat(fetched_at), status,
            json.dumps({"list": listed, "parm": {"stationName": "Made-up town"}}) if status == 200 else "<error/>")


AIRQ_REPLY = "reply_id long, station_name string, term string, fetched_at timestamp_ntz, status int, body string"


def test_history_keeps_every_distinct_reading_once(spark, scratch_dir):
    landing, table, checkpoint = _landing(scratch_dir)
    quarantine, exported = os.path.join(scratch_dir, "quarantine"), []

    def land(*replies):
        spark.createDataFrame(list(replies), AIRQ_REPLY).coalesce(1).write.mode("append").parquet(landing)

    def load():
        L.log_airq_history(spark, landing, table, checkpoint, quarantine, [lambda df, batch_id: exported.append(df.count())])
        rows = spark.read.schema(L.AIRQ_HISTORY_SCHEMA).parquet(table).collect() if os.path.exists(table) else []
        return sorted((r.datehour.isoformat(" ", "hours"), r.pm10) for r in rows)

    land(_airq_reply(1, "hourly", "2020-01-01 02:10", [("2020-01-01 02:00", "1")]),
         _airq_reply(2, "daily", "2020-01-01 02:10", [("2020-01-01 02:00", "20"), ("2020-01-01 01:00", "30"), ("2019-12-31 24:00", "-"), ("soon", "5")]),
         _airq_reply(3, "month", "2020-01-01 02:20", [], status=500))
    first = [("2020-01-01 00", None), ("2020-01-01 01", 30.0), ("2020-01-01 02", 20.0)]
    assert load() == first
    # The same reply again, an overlapping longer one with a revised value, and nothing new at the end.
    land(_airq_reply(4, "daily", "2020-01-01 02:10", [("2020-01-01 02:00", "20"), ("2020-01-01 01:00", "30"), ("2019-12-31 24:00", "-")]),
         _airq_reply(5, "3month", "2020-01-01 05:10", [("2020-01-01 02:00", "21"), ("2020-01-01 01:00", "30.0"), ("2019-12-31 23:00", "40")]))
    second = sorted([*first, ("2020-01-01 02", 21.0), ("2019-12-31 23", 40.0)], key=repr)
    assert sorted(load(), key=repr) == second
    assert sorted(load(), key=repr) == second
    assert exported == [3, 2]
    assert [r.reply_id for r in spark.read.parquet(quarantine).collect()] == [3]


def test_forecast_for_four_hours_after_the_latest_issue(spark):
    items = [("20200101", "1100", "20200101", "1500", "POP", "30"), (20200101, 1100, 20200101, 1500, "T3H", 4),
             ("20200101", "1100", "20200101", "1500", "POP", "40"), ("20200101", "0800", "20200101", "1500", "SKY", "1"),
             ("20200101", "1100", "20200101", "1800", "SKY", "3"), ("20200101", "1100", "20200101", "1500", "R06", "9")]
    names = ("baseDate", "baseTime", "fcstDate", "fcstTime", "category", "fcstValue")
    body = json.dumps({"response": {"body": {"items": {"item": [dict(zip(names, x)) for x in items]}}}})
    replies = spark.createDataFrame([(7, "Made-up town", dt.datetime(2020, 1, 1, 12, 10), body), (8, "Made-up town", dt.datetime(2020, 1, 1, 15, 0), body)],
                                    "reply_id long, address string, fetched_at timestamp_ntz, body string")
    row, = L.four_hour_forecasts(replies).collect()
    assert (row.station, row.datehour, row.reply_id) == ("Made-up town", dt.datetime(2020, 1, 1, 15), 7)
    assert (row.POP, row.T3H, row.SKY, row.WSD) == ("40", "4", None, None)


def test_repeats_that_arrive_again_rewrite_no_day(spark, data_dir, scratch_dir):
    landing, table, checkpoint = _landing(scratch_dir)
    replies = spark.read.parquet(f"{data_dir}/odd/uvi_replies.parquet").coalesce(1)
    replies.write.parquet(landing)
    L.log_uvi(spark, landing, table, checkpoint)
    files = lambda: {os.path.join(at, x) for at, _, names in os.walk(table) for x in names}
    before = files()
    # The same replies under new ids.
    replies.withColumn("reply_id", F.col("reply_id") + 10**6).write.mode("append").parquet(landing)
    L.log_uvi(spark, landing, table, checkpoint)
    assert before and files() == before
