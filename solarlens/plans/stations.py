"""Station jobs: enrichment, selection and the request tables of every feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.operators import requests as RQ
from solarlens.operators.stations import forecast_cells, geocode_stations, resolve_selectors, station_register
from solarlens.session import read_table, run_dir
from solarlens.sinks.tables import rewrite_table

FORECAST_AS_OF = dt.datetime(2020, 6, 15, 13, 5, 0)
UVI_DAY = dt.date(2020, 6, 15)
SUN_ANGLE_RANGE = (dt.datetime(2020, 6, 2, 14, 19), dt.datetime(2020, 12, 31, 23, 59))
SUNRISE_RANGE = (dt.date(2017, 1, 1), dt.date(2020, 12, 31))
SUN_ANGLE_OUTPUT_RANGE = 2  # the service's code for minutely output


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def station_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Stations with latitude and longitude from the latest reply for their address."""
    geo = geocode_stations(stations(spark, root), read_table(spark, root, "geocode_replies"))
    return geo.select("station_id", "location", "station_code", "address", "lat", "lon")


def station_forecast_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every station's forecast grid cell through the province, district and town tree."""
    return forecast_cells(stations(spark, root), read_table(spark, root, "grid_nodes"))


def station_registry(spark: SparkSession, root: str) -> DataFrame:
    """The station register: every station once, with coordinates, forecast cell and nearest air-quality station.

    The register is written as a table, which replaces the one before.
    """
    register = station_register(stations(spark, root), read_table(spark, root, "geocode_replies"), read_table(spark, root, "grid_nodes"))
    return rewrite_table(register, f"{run_dir(spark, 'station_registry')}/table")


def selectors_from_stations(st: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The standard selector set, derived from the station table.

    Selectors: ``all:uv``, ``all:airq``, ``nearest`` (an alias for the first
    air-quality station by ``station_id``), a group of the first two air-quality
    stations, every distinct UV station name and one name that matches nothing.
    Returns ``(selectors, aliases)``.
    """
    spark = st.sparkSession
    airq = st.where(F.col("kind") == "airq").select("station_id", F.trim("name").alias("name"))
    first_two = airq.orderBy("station_id").limit(2)
    group = first_two.agg(
        F.concat(F.lit("group:"), F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("station_id", "name"))), lambda x: x["name"]), ",")
        ).alias("selector")
    )
    aliases = airq.orderBy("station_id").limit(1).select(F.lit("nearest").alias("alias"), "name")
    fixed = spark.createDataFrame([("all:uv",), ("all:airq",), ("nearest",), ("no such station",)], "selector string")
    uv_names = st.where(F.col("kind") == "uv").select(F.trim("name").alias("selector")).distinct()
    return fixed.unionByName(group).unionByName(uv_names), aliases


def station_selection(spark: SparkSession, root: str) -> DataFrame:
    """Station selectors resolved to station codes."""
    st = stations(spark, root)
    selectors, aliases = selectors_from_stations(st)
    return resolve_selectors(st, selectors, aliases)


def airq_requests(spark: SparkSession, root: str) -> DataFrame:
    """One air-quality request per station name and term."""
    return RQ.airq_requests(stations(spark, root))


def forecast_requests(spark: SparkSession, root: str, as_of: dt.datetime = FORECAST_AS_OF) -> DataFrame:
    """One forecast request per station with an address, for the latest issue at ``as_of``."""
    st = stations(spark, root).where(F.col("address").isNotNull())
    cells = forecast_cells(st, read_table(spark, root, "grid_nodes"))
    return RQ.forecast_requests(cells, as_of)


def uvi_requests(spark: SparkSession, root: str, day: dt.date = UVI_DAY) -> DataFrame:
    """One UV-index form per UV station for ``day``."""
    return RQ.uvi_requests(stations(spark, root), day)


def geocode_requests(spark: SparkSession, root: str) -> DataFrame:
    """One address-search query per distinct station address."""
    return RQ.geocode_requests(stations(spark, root))


def uv_sites_with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    geo = station_geocode(spark, root)
    uv = stations(spark, root).where(F.col("kind") == "uv").select("station_id")
    return geo.join(uv, "station_id", "left_semi").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("station_id", "lat", "lon")


def sun_angle_backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every minute of the backfill range for every UV station with coordinates."""
    first, last = SUN_ANGLE_RANGE
    minutes = RQ.minute_calendar(uv_sites_with_coordinates(spark, root), first, last)
    return minutes.select(
        "station_id", "lat", "lon", "at",
        F.date_format("at", "yyyy-MM-dd").alias("date"),
        F.hour("at").alias("hour"),
        F.minute("at").alias("minute"),
        F.lit(SUN_ANGLE_OUTPUT_RANGE).alias("output_range"),
    )


def sunrise_backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the backfill range for every UV station with coordinates."""
    first, last = SUNRISE_RANGE
    return RQ.daily_calendar(uv_sites_with_coordinates(spark, root), first, last).select(
        "station_id", "lat", "lon", "date"
    )


# Reference SQL (DuckDB) for the request tables and the grid mapping, over ``stations`` and ``grid_nodes``.
AIRQ_REQUESTS_SQL = """
SELECT DISTINCT trim(s.name) AS station_name, t.term, t.data_term, t.num_of_rows
FROM stations s, (VALUES ('hourly', 'DAILY', 25), ('daily', 'DAILY', 25), ('month', 'MONTH', 744),
                         ('3month', '3MONTH', 2232)) AS t(term, data_term, num_of_rows)
WHERE s.kind = 'airq'
"""

UVI_REQUESTS_SQL = """
SELECT station_id, station_code AS stn_code, '202006150300' AS d_str FROM stations WHERE kind = 'uv'
"""

GEOCODE_REQUESTS_SQL = """
SELECT DISTINCT trim(regexp_replace(address, '\\s+', ' ', 'g')) AS query FROM stations
WHERE address IS NOT NULL AND trim(regexp_replace(address, '\\s+', ' ', 'g')) <> ''
"""

STATION_FORECAST_GRID_SQL = """
WITH s AS (SELECT station_id, address, string_split_regex(trim(address), '\\s+') AS t FROM stations),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_code, level, name ORDER BY node_code DESC) AS rn
                     FROM grid_nodes) WHERE rn = 1)
SELECT s.station_id, s.address,
       CAST(CASE WHEN n3.node_code IS NOT NULL THEN n3.nx ELSE 63 END AS INTEGER) AS nx,
       CAST(CASE WHEN n3.node_code IS NOT NULL THEN n3.ny ELSE 111 END AS INTEGER) AS ny,
       n3.node_code IS NOT NULL AS matched
FROM s
LEFT JOIN n n1 ON n1.level = 1 AND n1.parent_code IS NULL AND len(s.t) >= 3 AND n1.name = s.t[1]
LEFT JOIN n n2 ON n2.level = 2 AND n2.parent_code = n1.node_code AND n2.name = s.t[2]
LEFT JOIN n n3 ON n3.level = 3 AND n3.parent_code = n2.node_code AND n3.name = s.t[3]
"""
