"""Rendered astronomy pages to sun positions and rise/set times.

Pages are not well-formed XML, so ``xpath`` cannot be used; scoped regular
expressions pick the table of one element and the cells of its rows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.functions import values as V

_TABLE = r'(?s)id="sun-height-table".*?<tbody[^>]*>(.*?)</tbody>'
_ROW = r"(?s)<tr[^>]*>(.*?)</tr>"
_CELL = r"(?s)<td[^>]*>(.*?)</td>"


def _cells(row: Column) -> Column:
    return F.transform(F.regexp_extract_all(row, F.lit(_CELL), 1), lambda c: F.trim(c))


def sun_positions(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Angle pages to ``page_id, address, datetime, azimuth, altitude, solar_zenith, right_asc, left_asc``.

    Hourly pages use every row of the table: a cell of at most two characters is the
    hour, and the time is the requested date at that hour.  Minutely pages use the
    first row only, at the requested minute.  Angles are ``D M S`` texts in page order.
    """
    angle = pages.where(F.col("kind").isin("angle_hourly", "angle_minutely"))
    tbody = F.regexp_extract(F.col("html"), _TABLE, 1)
    rows = angle.select(
        "page_id", "address", "kind", "requested_at",
        F.posexplode(F.regexp_extract_all(tbody, F.lit(_ROW), 1)).alias("row_pos", "row"),
    )
    hourly = F.col("kind") == "angle_hourly"
    rows = rows.where(hourly | (F.col("row_pos") == 0)).withColumn("cells", _cells(F.col("row")))
    hour_cells = F.filter(F.col("cells"), lambda c: F.length(c) <= 2)
    angles = F.filter(F.col("cells"), lambda c: F.length(c) > 2)
    day = F.make_timestamp_ntz(
        F.year("requested_at"), F.month("requested_at"), F.dayofmonth("requested_at"), F.lit(0), F.lit(0), F.lit(0)
    )
    hour = F.get(hour_cells, 0).try_cast("int")
    at = F.when(hourly, day + F.make_dt_interval(F.lit(0), hour, F.lit(0), F.lit(0))).otherwise(
        T.minute_floor(F.col("requested_at"))
    )
    positions = rows.select(
        "page_id", "address", at.alias("datetime"), angles.alias("a")
    ).where(F.col("datetime").isNotNull())
    a = F.col("a")
    altitude = V.dms_to_degrees(F.get(a, 1), compat)
    return positions.select(
        "page_id",
        "address",
        "datetime",
        V.dms_to_degrees(F.get(a, 0), compat).alias("azimuth"),
        altitude.alias("altitude"),
        V.zenith_from_altitude(altitude).alias("solar_zenith"),
        V.dms_to_degrees(F.get(a, 2), compat).alias("right_asc"),
        V.dms_to_degrees(F.get(a, 3), compat).alias("left_asc"),
    )


def _first_span(html: Column, cls: str) -> Column:
    return F.regexp_extract(html, rf'(?s)<span[^>]*class="{cls}"[^>]*>(.*?)</span>', 1)


def rise_set_times(pages: DataFrame) -> DataFrame:
    """Rise/set pages to ``page_id, address, date, rise, culmination, set`` (``HH:mm`` texts).

    Only pages holding a ``sunrise`` span give a row; a span without two digit groups
    gives null.
    """
    riseset = pages.where(F.col("kind") == "riseset").where(
        F.col("html").rlike(r'<span[^>]*class="sunrise"')
    )
    return riseset.select(
        "page_id",
        "address",
        F.to_date("requested_at").alias("date"),
        T.korean_clock(_first_span(F.col("html"), "sunrise")).alias("rise"),
        T.korean_clock(_first_span(F.col("html"), "culmination")).alias("culmination"),
        T.korean_clock(_first_span(F.col("html"), "sunset")).alias("set"),
    )
