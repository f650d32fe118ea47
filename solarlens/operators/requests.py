"""Request tables: one row per call a feed or crawler makes.

Request rows carry only the parameters of a call; endpoints and credentials are
supplied when fetching.  Calendars are expanded with ``sequence`` generators per
station row, first into days and then, after spreading the day rows across tasks,
into minutes, so no single task produces a station's whole minute range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T

# Air-quality terms: the service's term code and the number of rows asked for.
AIRQ_TERMS = [
    ("hourly", "DAILY", 25),
    ("daily", "DAILY", 25),
    ("month", "MONTH", 744),
    ("3month", "3MONTH", 2232),
]
FORECAST_ROWS = 20


def airq_requests(stations: DataFrame) -> DataFrame:
    """One request per distinct trimmed air-quality station name and term."""
    terms = F.array(*[
        F.struct(F.lit(t).alias("term"), F.lit(c).alias("data_term"), F.lit(n).alias("num_of_rows"))
        for t, c, n in AIRQ_TERMS
    ])
    names = stations.where(F.col("kind") == "airq").select(F.trim("name").alias("station_name")).distinct()
    return names.select("station_name", F.inline(terms))


def forecast_requests(cells: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Forecast requests from stations' grid cells: latest issue date and time for ``as_of``."""
    issue = T.latest_issue(T.ntz_literal(as_of))
    return cells.select(
        "station_id",
        F.date_format(issue, "yyyyMMdd").alias("base_date"),
        F.date_format(issue, "HHmm").alias("base_time"),
        "nx",
        "ny",
        F.lit(FORECAST_ROWS).alias("num_of_rows"),
    )


def uvi_requests(stations: DataFrame, day: dt.date) -> DataFrame:
    """One form per UV station for ``day``: ``stn_code`` and ``d_str`` (``yyyyMMdd0300``)."""
    return stations.where(F.col("kind") == "uv").select(
        "station_id",
        F.col("station_code").alias("stn_code"),
        F.lit(day.strftime("%Y%m%d") + "0300").alias("d_str"),
    )


def normalised_address(address: Column) -> Column:
    """Address trimmed of edge blanks with runs of blanks collapsed to one space."""
    return F.trim(F.regexp_replace(address, r"\s+", " "))


def geocode_requests(stations: DataFrame) -> DataFrame:
    """One address-search query per distinct normalised, non-empty station address."""
    q = normalised_address(F.col("address"))
    return stations.select(q.alias("query")).where(F.col("query").isNotNull() & (F.col("query") != "")).distinct()


def daily_calendar(sites: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every day from ``first`` to ``last`` inclusive for every site row, as ``date``."""
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    return sites.select("*", F.explode(days).alias("date"))


def minute_calendar(sites: DataFrame, first: dt.datetime, last: dt.datetime, spread: int | None = None) -> DataFrame:
    """Every minute from ``first`` to ``last`` inclusive for every site row, as ``at``.

    Days are generated first and redistributed (``spread`` partitions, default the
    session's shuffle partitions), then each day row expands to its minutes.
    """
    by_day = daily_calendar(sites, first.date(), last.date())
    by_day = by_day.repartition(spread) if spread else by_day.repartition(F.col("date"))
    day_start = F.make_timestamp_ntz(
        F.year("date"), F.month("date"), F.dayofmonth("date"), F.lit(0), F.lit(0), F.lit(0)
    )
    lo = F.greatest(day_start, T.ntz_literal(first))
    hi = F.least(day_start + F.expr("INTERVAL 1439 MINUTES"), T.ntz_literal(last))
    minutes = F.sequence(lo, hi, F.expr("INTERVAL 1 MINUTE"))
    return by_day.select("*", F.explode(minutes).alias("at")).drop("date")
