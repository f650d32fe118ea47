"""Jobs that keep the logged air-quality table complete and readable: gaps, filling them, and versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.operators.hours import filling_term, hourly_gaps, unbroken_runs
from solarlens.operators.latest import pick_per_key
from solarlens.plans.feeds import flat_airq_readings
from solarlens.plans.pm_log import LOG_COLUMNS, PM_GRADES_SQL, keyed_rows, latest_rows, pm_grades, pm_log, typed_readings
from solarlens.session import run_dir, stored
from solarlens.sinks.tables import VersionedTable, rewrite_table, write_parquet
from solarlens.sources.replies import AIRQ_READING_COLUMNS

GAP_COLUMNS = ["station", "gap_start", "gap_end", "n_hours", "term"]


def logged_hours(log: DataFrame) -> DataFrame:
    """Every station and hour with a logged row, once."""
    return log.select(F.trim("station").alias("station"), T.parse_datehour(F.col("datehour")).alias("datehour")).where(
        F.col("datehour").isNotNull()).distinct()


def backfill_plan(log: DataFrame) -> DataFrame:
    """Gaps of the log, each with the service term that still reaches it."""
    gaps = hourly_gaps(logged_hours(log))
    return gaps.withColumn("term", filling_term(F.col("gap_start"), F.col("last_hour"))).select(*GAP_COLUMNS)


def pm_log_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Hours missing from the log, as one row for each gap of a station, and the service term that can fill it."""
    return backfill_plan(pm_log(spark, root))


def missing_readings(log: DataFrame, items: DataFrame) -> DataFrame:
    """For each hour missing from the log, the reading of the latest fetched reply that holds it.

    A reply can only fill hours between its station's first logged hour and the latest one of the
    whole log.  Readings are compared with the logged hours themselves, so gaps are never
    spread out into hours.
    """
    hours = logged_hours(log)
    series = hours.groupBy("station").agg(F.min("datehour").alias("first_hour")).withColumn("last_hour", hours.agg(F.max("datehour")).scalar())
    named = items.withColumn("station", F.trim("station")).where(F.col("datehour").isNotNull())
    latest = pick_per_key(named, ["station", "datehour"], [F.col("fetched_at"), F.col("reply_id"), -F.col("pos")],
                          [*AIRQ_READING_COLUMNS, "reply_id", "fetched_at"])
    within = latest.join(series, "station").where(F.col("datehour").between(F.col("first_hour"), F.col("last_hour")))
    return within.join(hours, ["station", "datehour"], "left_anti").drop("first_hour", "last_hour")


def as_logged(readings: DataFrame) -> DataFrame:
    """Typed readings in the text layout of the log, logged at the time of their reply."""
    names = dict(zip(AIRQ_READING_COLUMNS, ["khaiGrade", "khaiValue", "no2", "co", "o3", "so2", "pm10", "pm25"]))
    return readings.select(
        "station", F.date_format("datehour", "yyyy-MM-dd HH").alias("datehour"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("-")).alias(name) for c, name in names.items()],
        F.col("fetched_at").alias("logged_at"),
    ).select(*LOG_COLUMNS)


def fill_log(spark: SparkSession, table: str, items: DataFrame, remaining: str) -> DataFrame:
    """Add what the replies know of missing hours to the logged table, and write the gaps that remain to ``remaining``.

    Logged hours stay as they are, so a second run adds nothing.  Returns the added readings.
    """
    log = spark.read.parquet(table)
    added = stored(missing_readings(log, items))
    write_parquet(as_logged(added).select([F.col(x.name).cast(x.dataType) for x in log.select(*LOG_COLUMNS).schema]), table)
    rewrite_table(backfill_plan(spark.read.schema(log.schema).parquet(table)), remaining)
    return added.select("station", "datehour", *AIRQ_READING_COLUMNS, "reply_id")


def pm_log_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Readings added to a copy of the logged table for hours that it lacks and a landed reply holds."""
    base = run_dir(spark, "pm_log_gap_fill")
    pm_log(spark, root).select(*LOG_COLUMNS).write.parquet(f"{base}/log")
    return fill_log(spark, f"{base}/log", flat_airq_readings(spark, root), f"{base}/remaining")


POLLUTED = 3


def pm_pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of hours in which a station's PM10 or PM2.5 is graded bad or very bad."""
    worst = F.greatest("pm10_grade", "pm25_grade")
    hours = pm_grades(spark, root).withColumn("worst", worst).where(F.col("worst") >= POLLUTED)
    return unbroken_runs(hours, [F.max("worst").alias("worst_grade"), F.max("pm10").alias("max_pm10"), F.max("pm25").alias("max_pm25")])


def pm_station_monthly_grades(spark: SparkSession, root: str) -> DataFrame:
    """Hours of every station and month in each particulate grade."""
    counts = [F.count_if(F.col(f"{p}_grade") == grade).alias(f"{p}_grade{grade}") if grade else F.count_if(F.col(f"{p}_grade").isNull()).alias(f"{p}_none")
              for p in ("pm10", "pm25") for grade in (1, 2, 3, 4, 0)]
    return pm_grades(spark, root).groupBy("station", F.date_format("datehour", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), *counts)


def quarter_of(logged_at) -> F.Column:
    """The first day of a time's calendar quarter."""
    return F.to_date(F.make_timestamp_ntz(F.year(logged_at), (F.quarter(logged_at) - 1) * 3 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def publish_loads(log: DataFrame, table: VersionedTable) -> None:
    """Publish a version of the hourly table for every quarter of the log that has none yet.

    A version is the one before it merged with the quarter's rows, so older loads are not read
    again.  Quarters are taken in order of time, one after the other; their number grows with the
    years, not with the rows.
    """
    keyed = keyed_rows(log).withColumn("load", quarter_of(F.col("logged_at")))
    loads = log.select(quarter_of(F.col("logged_at")).alias("load")).where(F.col("load").isNotNull()).distinct().orderBy("load")
    for (load,) in loads.collect():
        newest = table.newest()
        if newest and load.isoformat() <= newest:
            continue
        rows = keyed.where(F.col("load") == F.lit(load)).drop("load").withColumn("n_versions", F.lit(1).cast("long"))
        if newest:
            rows = rows.unionByName(table.read(newest))
        table.publish(load.isoformat(), latest_rows(rows, counted=F.col("n_versions")))


def pm_table_versions(spark: SparkSession, root: str) -> DataFrame:
    """What the remaining versions of the hourly table hold of every station, one version for each quarter's load."""
    table = VersionedTable(spark, f"{run_dir(spark, 'pm_table_versions')}/hourly")
    publish_loads(pm_log(spark, root), table)
    found = None
    for version in table.versions():
        rows = typed_readings(table.read(version)).groupBy("station").agg(
            F.count(F.lit(1)).alias("n_hours"), F.max("datehour").alias("last_datehour"), F.sum("pm10").alias("sum_pm10"))
        rows = rows.select(F.lit(dt.date.fromisoformat(version)).alias("version"), "*")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return spark.createDataFrame([], "version date, station string, n_hours bigint, last_datehour timestamp_ntz, sum_pm10 double")
    return found


# Reference SQL (DuckDB) for the jobs above, over the landed ``pm_log`` table.
PM_LOG_BACKFILL_PLAN_SQL = """
WITH hours AS (
  SELECT DISTINCT trim(station) AS station, try_strptime(datehour, '%Y-%m-%d %H') AS h FROM pm_log
  WHERE regexp_full_match(datehour, '\\d{4}-\\d{2}-\\d{2} \\d{2}') AND try_strptime(datehour, '%Y-%m-%d %H') IS NOT NULL
), last AS (SELECT max(h) AS l FROM hours),
calendar AS (
  SELECT station, unnest(generate_series(min(h), (SELECT l FROM last), INTERVAL 1 HOUR)) AS h FROM hours GROUP BY station
), missing AS (
  SELECT station, h, h - to_hours(row_number() OVER (PARTITION BY station ORDER BY h)) AS run
  FROM calendar ANTI JOIN hours USING (station, h)
), gaps AS (SELECT station, min(h) AS gap_start, max(h) AS gap_end, count(*) AS n_hours FROM missing GROUP BY station, run)
SELECT station, gap_start, gap_end, n_hours,
       CASE WHEN gap_start > l - INTERVAL 25 HOUR THEN 'daily' WHEN gap_start > l - INTERVAL 744 HOUR THEN 'month'
            WHEN gap_start > l - INTERVAL 2232 HOUR THEN '3month' END AS term
FROM gaps, last
"""

PM_POLLUTION_EPISODES_SQL = f"""
WITH polluted AS (
  SELECT *, datehour - to_hours(row_number() OVER (PARTITION BY station ORDER BY datehour)) AS run
  FROM ({PM_GRADES_SQL}) WHERE coalesce(pm10_grade, 0) >= 3 OR coalesce(pm25_grade, 0) >= 3
)
SELECT station, min(datehour) AS started_at, max(datehour) AS ended_at, count(*) AS n_hours,
       max(greatest(coalesce(pm10_grade, 0), coalesce(pm25_grade, 0))) AS worst_grade, max(pm10) AS max_pm10, max(pm25) AS max_pm25
FROM polluted GROUP BY station, run
"""

PM_STATION_MONTHLY_GRADES_SQL = f"""
SELECT station, strftime(datehour, '%Y-%m') AS month, count(*) AS n_hours,
       count_if(pm10_grade = 1), count_if(pm10_grade = 2), count_if(pm10_grade = 3), count_if(pm10_grade = 4), count_if(pm10_grade IS NULL),
       count_if(pm25_grade = 1), count_if(pm25_grade = 2), count_if(pm25_grade = 3), count_if(pm25_grade = 4), count_if(pm25_grade IS NULL)
FROM ({PM_GRADES_SQL}) GROUP BY 1, 2
"""
