"""Restartable loggers: landed replies and files read as streams into duplicate-free tables.

Each logger reads a landed table as a file stream, reuses the batch transforms of
``sources`` on every micro-batch, and applies the batch with ``merge_batch``, so a
restart from the checkpoint neither loses nor repeats a key.  ``trigger`` defaults to
processing what has landed and stopping; pass a processing-time trigger to keep a
logger running (one hour for air quality, ten minutes for the UV index).
"""

from __future__ import annotations

from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.operators.latest import pick_per_key
from solarlens.operators.spectral import METRICS, light_metrics_table
from solarlens.session import spread_over_cores
from solarlens.sinks.tables import write_csv, write_parquet, write_sql
from solarlens.sources import replies as R
from solarlens.sources.spectra import isd_files, parse_isd
from solarlens.streaming.merge import (
    append_batch, append_new_rows, batch_folder, first_arrivals, landed_stream, merge_batch, run_stream,
)

UVI_TABLE_SCHEMA = (
    "station_code string, slot_at timestamp_ntz, date string, time string, tuvi double, "
    "fetched_at timestamp_ntz, reply_id bigint, pos int, month string"
)
AIRQ_TABLE_SCHEMA = (
    "station string, datehour timestamp_ntz, khai_grade int, khai_value int, no2 double, co double, "
    "o3 double, so2 double, pm10 double, pm25 double, reply_id bigint, fetched_at timestamp_ntz, day date"
)
AIRQ_HISTORY_SCHEMA = (
    "station string, datehour timestamp_ntz, khai_grade int, khai_value int, no2 double, co double, "
    "o3 double, so2 double, pm10 double, pm25 double, month string"
)
FORECAST_TABLE_SCHEMA = (
    "station string, datehour timestamp_ntz, "
    + ", ".join(f"{c} string" for c in R.FORECAST_CATEGORIES)
    + ", reply_id bigint, fetched_at timestamp_ntz, day date"
)
PM_LOG_COLUMNS = ["station", "datehour", "khaiGrade", "khaiValue", "no2", "co", "o3", "so2", "pm10", "pm25",
                  "logged_at"]
PM_LOG_TABLE_SCHEMA = (
    "station string, datehour string, khaiGrade string, khaiValue string, no2 string, co string, o3 string, "
    "so2 string, pm10 string, pm25 string, logged_at timestamp_ntz, day string"
)
SPECTRA_TABLE_SCHEMA = (
    "file_id bigint, file_path string, valid boolean, error string, measured_at timestamp_ntz, "
    "ccd_temp double, dc_ccd_temp double, "
    + ", ".join(f"{m} double" for m in METRICS)
    + ", measured_date date"
)

BatchSink = Callable[[DataFrame, int], None]


def csv_batch_sink(folder: str, columns: Sequence[str]) -> BatchSink:
    """CSV export with a header line, one sub-folder per batch id (a replay overwrites it)."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_csv(df.select(*columns), batch_folder(folder, batch_id), header=True, mode="overwrite")
    return sink


def sql_batch_sink(url: str, table: str, columns: Sequence[str], properties: Optional[dict] = None) -> BatchSink:
    """Append to an SQL table over JDBC, tagging rows with their batch id.

    A batch id already present in the table is not written again, so a replayed batch adds no
    rows.  The table must exist and have a column ``batch_id``: if it cannot be read, the batch
    fails and the stream tries it again, rather than taking the error for an empty table.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        written = (df.sparkSession.read.format("jdbc").option("url", url)
                   .option("query", f"SELECT COUNT(*) AS n FROM {table} WHERE batch_id = {int(batch_id)}")
                   .options(**(properties or {})).load().first()[0])
        if not written:
            write_sql(df.select(*columns).withColumn("batch_id", F.lit(int(batch_id))), url, table, "append",
                      properties)
    return sink


def _quarantine(df: DataFrame, folder: Optional[str], batch_id: int) -> None:
    if folder:
        write_parquet(df, batch_folder(folder, batch_id), mode="overwrite")


def log_uvi(spark: SparkSession, source: str, table: str, checkpoint: str,
            trigger: Optional[dict] = None) -> None:
    """UV-index replies to the ten-minute table: one row per station and slot, late slots kept.

    A slot missing from one reply and sent by a later one is added when it arrives;
    the earliest fetched reply holding a slot wins (then smaller reply id and position).
    Replies that land again are dropped before they are taken apart.  The table is partitioned
    by month: a day holds so few slots that most time would go into opening files.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        items = R.flatten_uvi(batch).where(F.col("slot_at").isNotNull()).withColumn("month", F.date_format("slot_at", "yyyy-MM"))
        merge_batch(spark, table, items, ["station_code", "slot_at"],
                    [F.col("fetched_at"), F.col("reply_id"), F.col("pos")], "month", UVI_TABLE_SCHEMA)

    replies = first_arrivals(landed_stream(spark, source), ["station_code", "term", "fetched_at", "body"])
    run_stream(replies, handle, checkpoint, trigger)


AIRQ_EXPORT_COLUMNS = ["station", "datehour", "khai_grade", "khai_value", "no2", "co", "o3", "so2", "pm10", "pm25"]


def newest_item_per_reply(items: DataFrame) -> DataFrame:
    """Each reply's newest reading: greatest datehour, ties by smaller position."""
    timed = items.where(F.col("datehour").isNotNull())
    payload = [c for c in timed.columns if c != "reply_id"]
    return pick_per_key(timed, ["reply_id"], [F.col("datehour"), -F.col("pos")], payload)


def log_airq(spark: SparkSession, source: str, table: str, checkpoint: str,
             quarantine: Optional[str] = None, sinks: Sequence[BatchSink] = (),
             trigger: Optional[dict] = None) -> None:
    """Hourly air-quality replies to the real-time table, fanned out to export sinks.

    Rejected replies (bad status or body) go to ``quarantine``.  Of each accepted
    hourly reply only its newest reading counts; a station-hour is kept from the
    earliest fetched reply (then smaller reply id).  Each new station-hour is sent to
    every sink exactly once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = R.airq_reply_status(batch)
        _quarantine(tagged.where(~F.col("accepted")).drop("accepted"), quarantine, batch_id)
        hourly = tagged.where(F.col("accepted") & (F.col("term") == "hourly")).drop("accepted", "reason")
        newest = newest_item_per_reply(R.flatten_airq(hourly)).withColumn("day", F.to_date("datehour"))

        merge_batch(spark, table, newest, ["station", "datehour"], [F.col("fetched_at"), F.col("reply_id")],
                    "day", AIRQ_TABLE_SCHEMA, on_new=_export(sinks, batch_id))

    run_stream(landed_stream(spark, source), handle, checkpoint, trigger)


def _export(sinks: Sequence[BatchSink], batch_id: int) -> Callable[[DataFrame], None]:
    """Send the new rows of a batch to every sink, computing them once."""
    def export(new_rows: DataFrame) -> None:
        if sinks:
            kept = new_rows.persist()
            try:
                for sink in sinks:
                    sink(kept, batch_id)
            finally:
                kept.unpersist()

    return export


LONGER_TERMS = ("daily", "month", "3month")


def log_airq_history(spark: SparkSession, source: str, table: str, checkpoint: str,
                     quarantine: Optional[str] = None, sinks: Sequence[BatchSink] = (),
                     trigger: Optional[dict] = None) -> None:
    """Daily, monthly and three-monthly air-quality replies to the history table, every reading kept.

    Such replies overlap: an hour is sent again by every later reply that reaches back to it.  The
    table holds each distinct reading once, so a repeat adds nothing, while a value that the service
    has revised stays as a further row of its station and hour.  New readings also go to every sink.
    Rejected replies go to ``quarantine``.  The table is partitioned by batch and month.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = R.airq_reply_status(batch.where(F.col("term").isin(*LONGER_TERMS)))
        _quarantine(tagged.where(~F.col("accepted")).drop("accepted"), quarantine, batch_id)
        readings = R.flatten_airq(tagged.where("accepted").drop("accepted", "reason")).where(F.col("datehour").isNotNull())
        append_new_rows(spark, table, readings.withColumn("month", F.date_format("datehour", "yyyy-MM")), "month",
                        AIRQ_HISTORY_SCHEMA, batch_id, on_new=_export(sinks, batch_id))

    run_stream(landed_stream(spark, source), handle, checkpoint, trigger)


def four_hour_forecasts(replies: DataFrame) -> DataFrame:
    """Per reply, the latest issue's forecast for four hours after it, pivoted to one row.

    The issue is the hour of the latest three-hourly issue at the fetch time, as replies stamp
    issues on the hour; only items of that issue, that target and the nine known categories
    count.  Replies without such items give nothing.
    """
    items = R.forecast_items(replies)
    issue = T.hour_floor(T.latest_issue(F.col("fetched_at")))
    counted = items.where(
        (F.col("issue_at") == issue)
        & (F.col("target_at") == issue + F.expr("INTERVAL 4 HOURS"))
        & F.col("category").isin(*R.FORECAST_CATEGORIES)
    )
    pivoted = R.pivot_forecast(counted, ["reply_id", "address", "fetched_at", "target_at"])
    return pivoted.select(
        F.col("address").alias("station"), F.col("target_at").alias("datehour"), *R.FORECAST_CATEGORIES,
        "reply_id", "fetched_at", F.to_date("target_at").alias("day"),
    )


def log_forecasts(spark: SparkSession, source: str, table: str, checkpoint: str,
                  trigger: Optional[dict] = None) -> None:
    """Forecast replies upserted into the weather table by station and hour; the latest fetch wins."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table, four_hour_forecasts(batch), ["station", "datehour"],
                    [F.col("fetched_at"), F.col("reply_id")], "day", FORECAST_TABLE_SCHEMA, keep_first=False)

    run_stream(landed_stream(spark, source), handle, checkpoint, trigger)


def log_pm_rows(spark: SparkSession, source: str, table: str, checkpoint: str,
                trigger: Optional[dict] = None) -> None:
    """The logged air-quality table deduplicated: the first version of each station-hour.

    The earliest ``logged_at`` wins; remaining ties are broken by the value texts so
    the choice is the same on every replay.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*PM_LOG_COLUMNS).withColumn("day", F.substring("datehour", 1, 10))
        order = [F.col(c) for c in ["logged_at", "khaiGrade", "khaiValue", "no2", "co", "o3", "so2", "pm10", "pm25"]]
        merge_batch(spark, table, rows, ["station", "datehour"], order, "day", PM_LOG_TABLE_SCHEMA)

    run_stream(landed_stream(spark, source), handle, checkpoint, trigger)


def ingest_spectra_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          quarantine: Optional[str] = None, max_files_per_trigger: Optional[int] = None,
                          trigger: Optional[dict] = None) -> None:
    """Landed spectrometer files to the light-metrics table, appended per micro-batch.

    Every ISD file gives one row keyed by ``file_id``; invalid files are also written,
    with their error, to ``quarantine``.  The same content landed under a new path is a
    new file and a new row.  Each batch is appended idempotently by its batch id (see
    :func:`append_batch`); the table is partitioned by ``batch_id`` and then
    ``measured_date``, so date filters still prune.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = light_metrics_table(parse_isd(spread_over_cores(isd_files(batch)))).persist()
        try:
            _quarantine(rows.where(~F.col("valid")).select("file_id", "file_path", "error"), quarantine, batch_id)
            append_batch(spark, table, rows, ["file_id"], [F.col("file_path")], "measured_date",
                         SPECTRA_TABLE_SCHEMA, batch_id)
        finally:
            rows.unpersist()

    run_stream(landed_stream(spark, source, max_files_per_trigger), handle, checkpoint, trigger)
