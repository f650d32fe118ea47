"""Archive jobs: landed archive files to typed tables, and summaries over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.functions.calendar import clear_flag
from solarlens.operators.latest import pick_per_key
from solarlens.plans.pm_log import pm_hourly_latest
from solarlens.session import read_table, run_dir, stored
from solarlens.sinks.tables import finish_replacements, replace_partitions, rewrite_table, write_parquet
from solarlens.sources import archives as A

POLLUTANTS = ["so2", "co", "o3", "no2", "pm10", "pm25"]


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_files")


def archive_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per archive file with kind, station, year and band taken from its path."""
    return A.inventory(archive_files(spark, root))


def asos_archive_load(spark: SparkSession, root: str) -> DataFrame:
    """The surface-weather CSV archive as one typed minute table."""
    base = run_dir(spark, "asos_archive_load")
    return load_asos_archive(archive_files(spark, root), f"{base}/table", f"{base}/quarantine")


def load_asos_archive(files: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Job: overwrite the surface-weather table and record malformed lines with path and line number."""
    lines = A.asos_lines(files).persist()
    try:
        write_parquet(A.asos_malformed(lines), quarantine, mode="overwrite")
        return rewrite_table(A.asos_rows(lines), table)
    finally:
        lines.unpersist()


def airq_workbook_load(spark: SparkSession, root: str) -> DataFrame:
    """Finalised air-quality workbooks as one hourly table."""
    return load_workbooks(archive_files(spark, root), f"{run_dir(spark, 'airq_workbook_load')}/table")


def load_workbooks(files: DataFrame, table: str) -> DataFrame:
    """Job: overwrite the finalised air-quality Parquet table from the workbooks."""
    return rewrite_table(A.workbook_table(A.workbook_records(files)), table)


def sky_archive_load(spark: SparkSession, root: str) -> DataFrame:
    """The sky-condition archive as ``station_code, datehour, sky`` in station and hour order."""
    table = load_sky_archive(archive_files(spark, root), f"{run_dir(spark, 'sky_archive_load')}/table")
    return table.orderBy("station_code", "datehour")


def load_sky_archive(files: DataFrame, table: str) -> DataFrame:
    """Job: write the sky Parquet table, sorted by station and hour."""
    rows = A.sky_rows(files).repartitionByRange("station_code", "datehour").sortWithinPartitions(
        "station_code", "datehour"
    )
    return rewrite_table(rows, table)


CLEAR_SKY, DAYLIGHT_HOURS = 1, (9, 12, 15)


def clear_days(sky: DataFrame) -> DataFrame:
    """Per station and date, whether the sky was clear at 9, 12 and 15 o'clock.

    Of several rows for an hour the greatest sky counts.  A missing hour never makes a clear day.
    ``listed`` tells whether the day is in the built-in calendar.
    """
    hours = sky.where(F.hour("datehour").isin(*DAYLIGHT_HOURS)).groupBy("station_code", "datehour").agg(F.max("sky").alias("sky"))
    days = hours.groupBy("station_code", F.to_date("datehour").alias("date")).agg(
        F.count(F.lit(1)).cast("int").alias("n_hours"), F.count_if(F.col("sky") == CLEAR_SKY).cast("int").alias("n_clear"))
    clear = F.when(F.col("n_clear") == len(DAYLIGHT_HOURS), 1).otherwise(0)
    return days.select("*", clear.alias("clear"), clear_flag(F.col("date")).alias("listed"))


def write_calendar(days: DataFrame, station_code: str, path: str) -> DataFrame:
    """Write a station's clear dates as a calendar, which the jobs over clear days take in place of their own."""
    return rewrite_table(days.where((F.col("station_code") == station_code) & (F.col("clear") == 1)).select("date"), path)


def clear_day_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Clear-sky days of every station of the sky archive; those of the first station are written as a calendar."""
    base = run_dir(spark, "clear_day_calendar")
    days = rewrite_table(clear_days(A.sky_rows(archive_files(spark, root))), f"{base}/days")
    first = days.agg(F.min("station_code")).first()[0]
    if first is not None:
        write_calendar(days, first, f"{base}/calendar")
    return days


def uvab_archive_merge(spark: SparkSession, root: str) -> DataFrame:
    """Hourly UVA and UVB archives joined per station and hour (full outer)."""
    return load_uvab_archive(archive_files(spark, root), f"{run_dir(spark, 'uvab_archive_merge')}/table")


def load_uvab_archive(files: DataFrame, table: str) -> DataFrame:
    """Job: write the merged UVA and UVB Parquet table."""
    return rewrite_table(A.merge_uvab(A.uvab_rows(files)), table)


def sunrise_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Headerless sunrise CSV files as a typed daily table."""
    return load_sunrise_csv(archive_files(spark, root), f"{run_dir(spark, 'sunrise_csv_load')}/table")


def load_sunrise_csv(files: DataFrame, table: str) -> DataFrame:
    """Job: write the sunrise Parquet table."""
    return rewrite_table(A.sunrise_rows(files), table)


def hourly_weather(minutes: DataFrame) -> DataFrame:
    """Surface-weather minute rows summarised per station and hour."""
    return minutes.groupBy("station_code", T.hour_floor(F.col("datetime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("temperature").alias("mean_temperature"),
        F.avg("wind_speed").alias("mean_wind_speed"),
        F.avg("humidity").alias("mean_humidity"),
        F.avg("local_air_pressure").alias("mean_local_air_pressure"),
        F.max("accum_precipitation").alias("max_accum_precipitation"),
    )


def asos_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Hourly surface-weather summary per station from the minute archive."""
    return hourly_weather(asos_archive_load(spark, root))


def daily_uv_totals(merged: DataFrame) -> DataFrame:
    """Daily UVA and UVB totals and maxima per station; hour-24 rows count for their written day."""
    return merged.groupBy("station_code", F.substring("datehour", 1, 10).alias("day")).agg(
        F.sum("sum_uva").alias("sum_uva"),
        F.sum("sum_uvb").alias("sum_uvb"),
        F.max("max_uva").alias("max_uva"),
        F.max("max_uvb").alias("max_uvb"),
    )


def uvab_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily UVA and UVB totals and maxima per station from the merged archive."""
    return daily_uv_totals(uvab_archive_merge(spark, root))


def workbook_readings(records: DataFrame) -> DataFrame:
    """Workbook records keyed like the hourly view: trimmed station name and hour."""
    return records.select(
        F.trim("station_name").alias("station"),
        F.col("datetime").alias("datehour"),
        "path", "modified_at", "row_pos", *POLLUTANTS,
    )


def final_vs_realtime(view: DataFrame, records: DataFrame) -> DataFrame:
    """Inner join of workbook rows and the hourly view on station and hour."""
    final = workbook_readings(records).where(F.col("station").isNotNull() & F.col("datehour").isNotNull())
    return final.join(view, ["station", "datehour"]).select(
        "station",
        "datehour",
        view["pm10"].alias("pm10_realtime"),
        final["pm10"].alias("pm10_final"),
        view["pm25"].alias("pm25_realtime"),
        final["pm25"].alias("pm25_final"),
    )


def pm_final_vs_realtime(spark: SparkSession, root: str) -> DataFrame:
    """Finalised workbook particulate values next to the real-time log for the same station-hour."""
    return final_vs_realtime(pm_hourly_latest(spark, root), A.workbook_records(archive_files(spark, root)))


HOURLY_SCHEMA = (
    "station string, datehour timestamp_ntz, " + ", ".join(f"{c} double" for c in POLLUTANTS) + ", khai_value int, source string, month string"
)


def final_readings(records: DataFrame) -> DataFrame:
    """One workbook row for each station and hour: the latest ``modified_at``, then the greatest path, then the last row."""
    final = workbook_readings(records).where(F.col("station").isNotNull() & F.col("datehour").isNotNull())
    return pick_per_key(final, ["station", "datehour"], [F.col("modified_at"), F.col("path"), F.col("row_pos")], POLLUTANTS)


def merge_final(hourly: DataFrame, final: DataFrame) -> DataFrame:
    """Hourly rows with finalised workbook values, nulls included, in place of their own."""
    winner = final.select("station", "datehour", *[F.col(c).alias(f"_f_{c}") for c in POLLUTANTS], F.lit(True).alias("_final"))
    merged = hourly.select("station", "datehour", *POLLUTANTS, "khai_value", "source").join(winner, ["station", "datehour"], "full_outer")
    is_final = F.col("_final").isNotNull()
    return merged.select(
        "station",
        "datehour",
        *[F.when(is_final, F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in POLLUTANTS],
        F.col("khai_value").cast("int").alias("khai_value"),
        F.when(is_final, F.lit("final")).otherwise(F.col("source")).alias("source"),
    )


def by_month(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("month", F.date_format("datehour", "yyyy-MM"))


def upsert_final(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """Merge workbook rows into the hourly table, which is partitioned by ``month``, and return the table.

    Only months for which the workbooks say something new are rewritten, so a second run with the
    same workbooks writes nothing.
    """
    finish_replacements(spark, table)
    hourly, final = spark.read.schema(HOURLY_SCHEMA).parquet(table), stored(final_readings(records))
    columns = ["station", "datehour", *POLLUTANTS]
    news = final.select(*columns).subtract(hourly.where("source = 'final'").select(*columns))
    months = stored(by_month(news).select("month").distinct())
    if not months.isEmpty():
        touched, new = (by_month(x).join(months, "month", "left_semi") for x in (hourly, final))
        replace_partitions(spark, table, by_month(merge_final(touched, new)), "month")
    return spark.read.schema(HOURLY_SCHEMA).parquet(table).drop("month")


def pm_final_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored hourly air-quality table after merging finalised workbook values into it."""
    table = f"{run_dir(spark, 'pm_final_upsert')}/hourly"
    logged = pm_hourly_latest(spark, root).select("station", "datehour", *POLLUTANTS, "khai_value", F.lit("realtime").alias("source"))
    by_month(logged).hint("rebalance", "month").write.partitionBy("month").parquet(table)
    return upsert_final(spark, table, A.workbook_records(archive_files(spark, root)))


# Reference SQL (DuckDB) over ``archive_files``.
ARCHIVE_FILE_INVENTORY_SQL = """
SELECT path, kind,
       CASE WHEN kind IN ('asos', 'sky', 'uvab')
            THEN NULLIF(regexp_extract(path, '^/?archive/[^/]+/([^/]+)/', 1), '') END AS station_code,
       TRY_CAST(NULLIF(regexp_extract(path, '(?:^|/)(\\d{4})(?:/|$)', 1), '') AS INTEGER) AS year,
       CASE WHEN file_name LIKE '%\\_UVA\\_%' ESCAPE '\\' THEN 'UVA'
            WHEN file_name LIKE '%\\_UVB\\_%' ESCAPE '\\' THEN 'UVB' END AS band,
       file_name, length
FROM (SELECT path, length, NULLIF(regexp_extract(path, '^/?archive/([^/]+)/', 1), '') AS kind,
             regexp_extract(path, '[^/]*$', 0) AS file_name
      FROM archive_files)
"""
