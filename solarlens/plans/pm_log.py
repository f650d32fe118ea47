"""Jobs over the logged hourly air-quality table (``pm_log``).

The log is appended by the real-time logger: hourly batches hold one row per
station, daily batches the last 25 hours, so most station-hours appear many times
and values are sometimes revised.  All values are text as logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.functions import values as V
from solarlens.functions.calendar import with_clear_flag
from solarlens.operators.latest import pick_per_key
from solarlens.session import read_table, run_dir
from solarlens.sinks.tables import compact_table, fan_out, write_csv, write_parquet

VALUE_COLUMNS = ["khaiGrade", "khaiValue", "no2", "co", "o3", "so2", "pm10", "pm25"]
LOG_COLUMNS = ["station", "datehour", *VALUE_COLUMNS, "logged_at"]


def pm_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pm_log")


# Which of several logged rows of one hour counts: the latest, then the one with the greatest texts.
LATEST_FIRST = ["logged_at", "khaiValue", "pm10", "pm25", "no2", "o3", "co", "so2", "khaiGrade"]


def keyed_rows(log: DataFrame) -> DataFrame:
    """Logged rows with the trimmed station and the hour as a timestamp; rows without a readable hour are left out."""
    return log.select(
        F.trim("station").alias("station"),
        T.parse_datehour(F.col("datehour")).alias("datehour"),
        *VALUE_COLUMNS,
        "logged_at",
    ).where(F.col("datehour").isNotNull())


def latest_rows(keyed: DataFrame, counted: Column | None = None) -> DataFrame:
    """The latest logged version of every station-hour, as text, and how many there are (``n_versions``)."""
    order = [F.col(c) for c in LATEST_FIRST]
    return pick_per_key(keyed, ["station", "datehour"], order, [*VALUE_COLUMNS, "logged_at"], count_as="n_versions", counted=counted)


def typed_readings(latest: DataFrame) -> DataFrame:
    """Latest rows with their values as numbers."""
    return latest.select(
        "station",
        "datehour",
        V.to_int(F.col("khaiGrade")).alias("khai_grade"),
        V.to_int(F.col("khaiValue")).alias("khai_value"),
        *[V.to_double(F.col(c)).alias(c) for c in ["no2", "co", "o3", "so2", "pm10", "pm25"]],
        "logged_at",
        "n_versions",
    )


def hourly_latest(log: DataFrame) -> DataFrame:
    """One typed row per station and hour from its latest logged version.

    The winner has the latest ``logged_at``; among rows sharing it, the greatest texts
    of khaiValue, pm10, pm25, no2, o3, co, so2 and khaiGrade in that order (nulls
    lowest).  ``n_versions`` counts all rows of the key, repeats included.
    """
    return typed_readings(latest_rows(keyed_rows(log)))


def pm_hourly_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly air-quality view: one typed row per station and hour."""
    return hourly_latest(pm_log(spark, root))


def with_grades(view: DataFrame) -> DataFrame:
    return view.withColumns({"pm10_grade": V.pm10_grade(F.col("pm10")), "pm25_grade": V.pm25_grade(F.col("pm25"))})


def pm_grades(spark: SparkSession, root: str) -> DataFrame:
    """PM10 and PM2.5 grades of every station-hour."""
    return with_grades(pm_hourly_latest(spark, root)).select(
        "station", "datehour", "pm10", "pm25", "pm10_grade", "pm25_grade"
    )


def with_seasons(view: DataFrame) -> DataFrame:
    d = F.date_format("datehour", "yyyy-MM-dd")
    return view.withColumn("d", d).withColumns(
        {
            "year": T.year_of(F.col("d")),
            "month": T.month_of(F.col("d")),
            "day": T.day_of(F.col("d")),
            "month_str": T.month_text(F.col("d")),
            "hour": F.hour("datehour"),
        }
    ).withColumn("season", T.season(F.col("month")))


def reading_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Date parts and season of every station-hour."""
    return with_seasons(pm_hourly_latest(spark, root)).select(
        "station", "datehour", "d", "year", "month", "day", "month_str", "hour", "season"
    )


def clear_day_flag(spark: SparkSession, root: str, calendar: DataFrame | None = None) -> DataFrame:
    """Every distinct logged date flagged 1 when it is a clear-sky calendar day."""
    dates = (
        pm_log(spark, root)
        .select(T.parse_date(F.substring("datehour", 1, 10)).alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return with_clear_flag(dates, "date", calendar).select("date", F.col("clear").cast("int"))


def pm_value_casts(spark: SparkSession, root: str) -> DataFrame:
    """Numeric tests and safe casts of every distinct logged value text."""
    texts = (
        pm_log(spark, root)
        .select(F.explode(F.array(*[F.col(c) for c in VALUE_COLUMNS])).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    v = F.col("value")
    return texts.select(
        "value",
        V.is_number(v).alias("is_number"),
        V.to_double(v).alias("as_double"),
        V.to_int(v).alias("as_int"),
    )


GASES = ["no2", "co", "o3", "so2"]


def rowwise_pollutant_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row-wise sum, mean, maximum and minimum of the four gases of each station-hour."""
    cols = [F.col(c) for c in GASES]
    return pm_hourly_latest(spark, root).select(
        "station",
        "datehour",
        V.row_sum(cols).alias("row_sum"),
        V.row_mean(cols).alias("row_mean"),
        V.row_max(cols).alias("row_max"),
        V.row_min(cols).alias("row_min"),
    )


def airq_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily particulate means and maxima per station."""
    return (
        pm_hourly_latest(spark, root)
        .groupBy("station", F.to_date("datehour").alias("date"))
        .agg(
            F.count("pm10").alias("n_hours"),
            F.avg("pm10").alias("mean_pm10"),
            F.avg("pm25").alias("mean_pm25"),
            F.max("pm10").alias("max_pm10"),
        )
    )


def pm_grade_hours_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours per station, season and PM10 grade (a null grade is its own group).

    Grade and season both derive from the same keyed view, so they are computed on one
    row instead of joining two copies of it.
    """
    view = with_seasons(with_grades(pm_hourly_latest(spark, root)))
    return view.groupBy("station", "season", "pm10_grade").agg(F.count(F.lit(1)).alias("n_hours"))


def pm_log_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Latest logged hour per station, plus a whole-table row with a null station."""
    log = pm_log(spark, root).select("station", T.parse_datehour(F.col("datehour")).alias("dh"), "logged_at")
    return log.rollup("station").agg(
        F.max("dh").alias("last_datehour"),
        F.max("logged_at").alias("last_logged_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def pm_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the logged table in station and hour order, published as a new version of it."""
    log = pm_log(spark, root).select(*LOG_COLUMNS)
    compacted = compact_table(spark, log, f"{run_dir(spark, 'pm_log_compaction')}/pm_log")
    return compacted.orderBy("station", "datehour")


def export_rows(log: DataFrame) -> DataFrame:
    """Rows sent to the export sinks: station, datehour, pm10 and pm25 texts."""
    return log.select(*LOG_COLUMNS).distinct().select("station", "datehour", "pm10", "pm25")


def pm_table_export(spark: SparkSession, root: str) -> DataFrame:
    """Compacted rows reduced to four text columns, as sent to a Parquet table and a CSV folder."""
    base, rows = run_dir(spark, "pm_table_export"), export_rows(pm_log(spark, root))
    written = fan_out(rows, [lambda df: write_parquet(df, f"{base}/table"), lambda df: write_csv(df, f"{base}/csv")])
    return spark.read.parquet(f"{base}/table") if written[0] else spark.createDataFrame([], rows.schema)


# Reference SQL (DuckDB) for the jobs above, over the landed ``pm_log`` table.
_TRIM = "' \t\n\r'"
_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _sql_double(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, {_TRIM}), '{_DECIMAL}') "
            f"THEN TRY_CAST(trim({col}, {_TRIM}) AS DOUBLE) END")


def _sql_int(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, {_TRIM}), '[+-]?\\d+') "
            f"THEN TRY_CAST(trim({col}, {_TRIM}) AS INTEGER) END")


PM_HOURLY_LATEST_SQL = f"""
WITH keyed AS (
  SELECT trim(station) AS station,
         CASE WHEN regexp_full_match(datehour, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}')
              THEN try_strptime(datehour, '%Y-%m-%d %H') END AS dh,
         khaiGrade, khaiValue, no2, co, o3, so2, pm10, pm25, logged_at
  FROM pm_log
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, dh ORDER BY logged_at DESC, khaiValue DESC NULLS LAST,
             pm10 DESC NULLS LAST, pm25 DESC NULLS LAST, no2 DESC NULLS LAST, o3 DESC NULLS LAST,
             co DESC NULLS LAST, so2 DESC NULLS LAST, khaiGrade DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY station, dh) AS n_versions
  FROM keyed WHERE dh IS NOT NULL
)
SELECT station, dh AS datehour, {_sql_int('khaiGrade')} AS khai_grade, {_sql_int('khaiValue')} AS khai_value,
       {_sql_double('no2')} AS no2, {_sql_double('co')} AS co, {_sql_double('o3')} AS o3,
       {_sql_double('so2')} AS so2, {_sql_double('pm10')} AS pm10, {_sql_double('pm25')} AS pm25,
       logged_at, n_versions
FROM ranked WHERE rn = 1
"""

PM_GRADES_SQL = f"""
SELECT station, datehour, pm10, pm25,
       CASE WHEN pm10 IS NULL OR isnan(pm10) THEN NULL WHEN pm10 <= 30 THEN 1 WHEN pm10 <= 80 THEN 2
            WHEN pm10 <= 150 THEN 3 ELSE 4 END AS pm10_grade,
       CASE WHEN pm25 IS NULL OR isnan(pm25) THEN NULL WHEN pm25 <= 15 THEN 1 WHEN pm25 <= 35 THEN 2
            WHEN pm25 <= 75 THEN 3 ELSE 4 END AS pm25_grade
FROM ({PM_HOURLY_LATEST_SQL})
"""

READING_SEASONS_SQL = f"""
SELECT station, datehour, strftime(datehour, '%Y-%m-%d') AS d, year(datehour) AS year, month(datehour) AS month,
       day(datehour) AS day, strftime(datehour, '%m') AS month_str, hour(datehour) AS hour,
       CASE WHEN month(datehour) BETWEEN 3 AND 5 THEN 0 WHEN month(datehour) BETWEEN 6 AND 8 THEN 1
            WHEN month(datehour) BETWEEN 9 AND 11 THEN 2 WHEN month(datehour) <= 12 THEN 3 ELSE -1 END AS season
FROM ({PM_HOURLY_LATEST_SQL})
"""

AIRQ_DAILY_MEANS_SQL = f"""
SELECT station, CAST(datehour AS DATE) AS date, count(pm10) AS n_hours, avg(pm10) AS mean_pm10,
       avg(pm25) AS mean_pm25, max(pm10) AS max_pm10
FROM ({PM_HOURLY_LATEST_SQL}) GROUP BY 1, 2
"""

ROWWISE_POLLUTANT_STATS_SQL = f"""
SELECT station, datehour, no2 + co + o3 + so2 AS row_sum, (no2 + co + o3 + so2) / 4.0 AS row_mean,
       CASE WHEN no2 IS NULL OR co IS NULL OR o3 IS NULL OR so2 IS NULL THEN NULL
            ELSE greatest(no2, co, o3, so2) END AS row_max,
       CASE WHEN no2 IS NULL OR co IS NULL OR o3 IS NULL OR so2 IS NULL THEN NULL
            ELSE least(no2, co, o3, so2) END AS row_min
FROM ({PM_HOURLY_LATEST_SQL})
"""

PM_GRADE_HOURS_BY_SEASON_SQL = f"""
SELECT g.station, s.season, g.pm10_grade, count(*) AS n_hours
FROM ({PM_GRADES_SQL}) g JOIN ({READING_SEASONS_SQL}) s ON g.station = s.station AND g.datehour = s.datehour
GROUP BY 1, 2, 3
"""

PM_LOG_HIGH_WATER_SQL = """
SELECT station,
       max(CASE WHEN regexp_full_match(datehour, '\\d{4}-\\d{2}-\\d{2} \\d{2}')
                THEN try_strptime(datehour, '%Y-%m-%d %H') END) AS last_datehour,
       max(logged_at) AS last_logged_at, count(*) AS n_rows
FROM pm_log GROUP BY ROLLUP (station)
"""

PM_LOG_COMPACTION_SQL = """
SELECT DISTINCT station, datehour, khaiGrade, khaiValue, no2, co, o3, so2, pm10, pm25, logged_at
FROM pm_log ORDER BY station, datehour
"""

PM_TABLE_EXPORT_SQL = """
SELECT station, datehour, pm10, pm25
FROM (SELECT DISTINCT station, datehour, khaiGrade, khaiValue, no2, co, o3, so2, pm10, pm25, logged_at FROM pm_log)
"""

PM_VALUE_CASTS_SQL = f"""
SELECT value,
       regexp_full_match(trim(value, {_TRIM}), '{_DECIMAL}') AS is_number,
       {_sql_double('value')} AS as_double,
       {_sql_int('value')} AS as_int
FROM (SELECT DISTINCT unnest([khaiGrade, khaiValue, no2, co, o3, so2, pm10, pm25]) AS value FROM pm_log)
WHERE value IS NOT NULL
"""


def _clear_day_sql() -> str:
    from solarlens.functions.calendar import CLEAR_DAYS

    listed = ", ".join(f"DATE '{d}'" for d in CLEAR_DAYS)
    return f"""
SELECT date, CASE WHEN date IN ({listed}) THEN 1 ELSE 0 END AS clear
FROM (SELECT DISTINCT CAST(try_strptime(substr(datehour, 1, 10), '%Y-%m-%d') AS DATE) AS date FROM pm_log
      WHERE regexp_full_match(substr(datehour, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}'))
WHERE date IS NOT NULL
"""


CLEAR_DAY_FLAG_SQL = _clear_day_sql()
