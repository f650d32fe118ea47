"""Jobs over landed service replies and rendered pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.operators.latest import pick_per_key
from solarlens.session import read_table, run_dir
from solarlens.sinks.tables import write_parquet
from solarlens.sources import pages as PG
from solarlens.sources import replies as R

AIRQ_COLUMNS = ["station", "datehour", "reply_id", *R.AIRQ_READING_COLUMNS]


def airq_reply_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Accepted air-quality replies flattened to typed hourly station readings."""
    write_parquet(airq_quarantine(spark, root), f"{run_dir(spark, 'airq_reply_flatten')}/quarantine")
    return flat_airq_readings(spark, root)


def flat_airq_readings(spark: SparkSession, root: str) -> DataFrame:
    return R.flatten_airq(read_table(spark, root, "airq_replies"))


def airq_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Air-quality replies that were rejected, with the reason."""
    return R.airq_reply_status(read_table(spark, root, "airq_replies")).where(~F.col("accepted")).drop("accepted")


def latest_reading_per_station(items: DataFrame) -> DataFrame:
    """Per station, the reading with the greatest hour; ties by latest fetch, greater reply, smaller pos."""
    timed = items.where(F.col("datehour").isNotNull())
    order = [F.col("datehour"), F.col("fetched_at"), F.col("reply_id"), -F.col("pos")]
    payload = ["datehour", "reply_id", *R.AIRQ_READING_COLUMNS]
    return pick_per_key(timed, ["station"], order, payload).select(*AIRQ_COLUMNS)


def airq_latest_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Latest air-quality reading of every station across all replies."""
    return latest_reading_per_station(flat_airq_readings(spark, root))


def uvi_reply_flatten(spark: SparkSession, root: str) -> DataFrame:
    """UV-index replies flattened to ten-minute station readings."""
    return R.flatten_uvi(read_table(spark, root, "uvi_replies"))


def current_slot_only(items: DataFrame) -> DataFrame:
    """Items of ten-minute replies stamped at the fetch time floored to ten minutes."""
    slot = T.minute_floor(F.col("fetched_at"), 10)
    return items.where((F.col("term") == "10min") & (F.col("slot_at") == slot))


def uvi_current_slot(spark: SparkSession, root: str) -> DataFrame:
    """The current ten-minute slot of every ten-minute UV-index reply; late slots are lost here."""
    return current_slot_only(uvi_reply_flatten(spark, root)).select(
        "reply_id", "pos", "station_code", "date", "time", "tuvi"
    )


UVI_LOG_COLUMNS = ["station_code", "slot_at", "date", "time", "tuvi"]


def first_seen_slots(items: DataFrame) -> DataFrame:
    """One row per station and slot from the earliest fetched reply; ties by reply_id, then pos."""
    timed = items.where(F.col("slot_at").isNotNull())
    order = [F.col("fetched_at"), F.col("reply_id"), F.col("pos")]
    return pick_per_key(timed, ["station_code", "slot_at"], order, ["date", "time", "tuvi"], largest=False).select(
        *UVI_LOG_COLUMNS
    )


def uvi_slot_table(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate-free ten-minute UV table as built from all replies at once."""
    return first_seen_slots(uvi_reply_flatten(spark, root))


def daily_peaks(slots: DataFrame) -> DataFrame:
    """Per station and date: peak tuvi, the earliest time reaching it, slot count and mean."""
    present = slots.where(F.col("tuvi").isNotNull())
    agg = present.groupBy("station_code", "date").agg(
        F.min(F.struct((-F.col("tuvi")).alias("neg"), F.col("time").alias("time"))).alias("_peak"),
        F.count("tuvi").alias("n_slots"),
        F.avg("tuvi").alias("mean_tuvi"),
    )
    return agg.select(
        "station_code",
        "date",
        (-F.col("_peak.neg")).alias("max_tuvi"),
        F.col("_peak.time").alias("peak_time"),
        "n_slots",
        "mean_tuvi",
    )


def uvi_daily_peak(spark: SparkSession, root: str) -> DataFrame:
    """Daily UV-index peak, its time and the daily mean per station."""
    return daily_peaks(uvi_slot_table(spark, root))


def midday_percentiles(slots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of 10:00-15:50 tuvi per station and month."""
    midday = slots.where(F.col("time").between("10:00", "15:50") & F.col("tuvi").isNotNull())
    agg = midday.groupBy("station_code", F.date_format("slot_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tuvi", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("station_code", "month", "n", F.get("_p", 0).alias("p50"), F.get("_p", 1).alias("p90"))


def uvi_monthly_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate midday UV-index median and 90th percentile per station and month."""
    return midday_percentiles(uvi_slot_table(spark, root))


def issue_times(replies: DataFrame) -> DataFrame:
    issue = T.latest_issue(F.col("fetched_at"))
    return replies.select(
        "reply_id",
        "fetched_at",
        issue.alias("issue_at"),
    ).withColumns(
        {
            "base_date": F.date_format("issue_at", "yyyyMMdd"),
            "base_time": F.date_format("issue_at", "HHmm"),
        }
    )


def forecast_issue_time(spark: SparkSession, root: str) -> DataFrame:
    """The latest three-hourly forecast issue for each reply's fetch time."""
    return issue_times(read_table(spark, root, "forecast_replies"))


def forecast_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Each forecast reply pivoted to one row per issue and target time, nine categories as columns."""
    items = R.forecast_items(read_table(spark, root, "forecast_replies"))
    return R.pivot_forecast(items, ["reply_id", "address", "issue_at", "target_at"])


def sun_angle_pages_parse(spark: SparkSession, root: str) -> DataFrame:
    """Hourly and minutely sun positions in decimal degrees, with solar zenith."""
    return PG.sun_positions(read_table(spark, root, "sun_pages"))


def sunrise_pages_parse(spark: SparkSession, root: str) -> DataFrame:
    """Sunrise, culmination and sunset clock times of rise/set pages."""
    return PG.rise_set_times(read_table(spark, root, "sun_pages"))


# Reference SQL (DuckDB) over ``forecast_replies``.
FORECAST_ISSUE_TIME_SQL = """
SELECT reply_id, fetched_at, issue_at, strftime(issue_at, '%Y%m%d') AS base_date, strftime(issue_at, '%H%M') AS base_time
FROM (SELECT reply_id, fetched_at,
             date_trunc('hour', fetched_at) - to_hours(CAST((hour(fetched_at) + 1) % 3 AS BIGINT))
             + INTERVAL 30 MINUTE AS issue_at
      FROM forecast_replies)
"""
