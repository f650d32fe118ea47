"""Service replies landed as rows (``reply_id``, request columns, ``fetched_at``, ``body``).

Bodies are parsed with ``from_json`` against declared schemas whose leaves are all
strings: every value is read as the text the service sent and typed afterwards, so a
service that sends ``"0500"`` one day and ``500`` the next yields the same rows.
Items are exploded with their 0-based position, which later steps use to break ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.functions import values as V

AIRQ_ITEM_FIELDS = [
    "dataTime", "mangName", "khaiGrade", "khaiValue", "no2Value", "coValue",
    "o3Value", "so2Value", "pm10Value", "pm25Value",
]
AIRQ_SCHEMA = (
    "list array<struct<" + ", ".join(f"{f}: string" for f in AIRQ_ITEM_FIELDS) + ">>, "
    "parm struct<stationName: string, dataTerm: string>, totalCount string"
)
UVI_SCHEMA = "timeseries array<struct<uvb_date: string, site_code: string, tuvi: string>>, result string"
FORECAST_SCHEMA = (
    "response struct<header: struct<resultCode: string, resultMsg: string>, "
    "body: struct<items: struct<item: array<struct<baseDate: string, baseTime: string, category: string, "
    "fcstDate: string, fcstTime: string, fcstValue: string, nx: string, ny: string>>>>>"
)
GEOCODE_SCHEMA = (
    "documents array<struct<address_name: string, "
    "road_address: struct<address_name: string, x: string, y: string>, "
    "address: struct<address_name: string, x: string, y: string>>>"
)

# Forecast categories kept as columns of the weather table, in column order.
FORECAST_CATEGORIES = ["POP", "PTY", "REH", "SKY", "T3H", "UUU", "VEC", "VVV", "WSD"]


def parses_as_json(body: Column) -> Column:
    """True when ``body`` is well-formed JSON; false for null or malformed text."""
    return F.coalesce(F.try_parse_json(body).isNotNull(), F.lit(False))


def airq_reply_status(replies: DataFrame) -> DataFrame:
    """Tag each air-quality reply with ``accepted`` and, when rejected, a ``reason``."""
    ok_status = F.col("status") == 200
    ok_body = parses_as_json(F.col("body"))
    reason = (
        F.when(~ok_status, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(~ok_body, F.lit("body is not JSON"))
    )
    return replies.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


AIRQ_READING_COLUMNS = ["khai_grade", "khai_value", "no2", "co", "o3", "so2", "pm10", "pm25"]


def flatten_airq(replies: DataFrame) -> DataFrame:
    """Accepted air-quality replies to one typed row per ``body.list`` item.

    Columns: ``reply_id, pos, station, term, fetched_at, datehour, khai_grade,
    khai_value, no2, co, o3, so2, pm10, pm25``.  ``datehour`` fixes hour 24 to
    midnight of the next day; dashes and other non-numeric values are null.
    """
    accepted = airq_reply_status(replies).where("accepted")
    parsed = accepted.select(
        "reply_id", "station_name", "term", "fetched_at", F.from_json("body", AIRQ_SCHEMA).alias("j")
    )
    items = parsed.select(
        "reply_id", "term", "fetched_at",
        F.coalesce(F.col("j.parm.stationName"), F.col("station_name")).alias("station"),
        F.posexplode("j.list").alias("pos", "it"),
    )
    it = F.col("it")
    return items.select(
        "reply_id",
        F.col("pos").cast("int").alias("pos"),
        "station",
        "term",
        "fetched_at",
        T.datehour_hour24(it["dataTime"]).alias("datehour"),
        V.to_int(it["khaiGrade"]).alias("khai_grade"),
        V.to_int(it["khaiValue"]).alias("khai_value"),
        *[V.to_double(it[f"{g}Value"]).alias(g) for g in ["no2", "co", "o3", "so2", "pm10", "pm25"]],
    )


def flatten_uvi(replies: DataFrame) -> DataFrame:
    """UV-index replies to one row per ``body.timeseries`` item.

    Columns: ``reply_id, pos, station_code, term, fetched_at, date, time, slot_at,
    tuvi``.  The station comes from the request row (the item's own ``site_code`` may
    lack leading zeros).
    """
    parsed = replies.where(parses_as_json(F.col("body"))).select(
        "reply_id", "station_code", "term", "fetched_at", F.from_json("body", UVI_SCHEMA).alias("j")
    )
    items = parsed.select(
        "reply_id", "station_code", "term", "fetched_at", F.posexplode("j.timeseries").alias("pos", "it")
    )
    slot = T.compact_minute(F.col("it.uvb_date"))
    return items.select(
        "reply_id",
        F.col("pos").cast("int").alias("pos"),
        "station_code",
        "term",
        "fetched_at",
        F.date_format(slot, "yyyy-MM-dd").alias("date"),
        F.date_format(slot, "HH:mm").alias("time"),
        slot.alias("slot_at"),
        V.to_double(F.col("it.tuvi")).alias("tuvi"),
    )


def _padded(text: Column, width: int) -> Column:
    return F.lpad(F.trim(text), width, "0")


def forecast_items(replies: DataFrame) -> DataFrame:
    """Forecast replies to one row per item with issue and target times.

    Columns: ``reply_id, address, fetched_at, pos, issue_at, target_at, category,
    value``.  Dates and times are read as text, numbers zero-padded to 8 and 4 digits.
    """
    parsed = replies.where(parses_as_json(F.col("body"))).select(
        "reply_id", "address", "fetched_at", F.from_json("body", FORECAST_SCHEMA).alias("j")
    )
    items = parsed.select(
        "reply_id", "address", "fetched_at", F.posexplode("j.response.body.items.item").alias("pos", "it")
    )
    it = F.col("it")

    def stamp(d: Column, t: Column) -> Column:
        dd, tt = _padded(d, 8), _padded(t, 4)
        pattern_d, pattern_t = r"^(\d{4})(\d{2})(\d{2})$", r"^(\d{2})(\d{2})$"
        return F.try_make_timestamp_ntz(
            F.regexp_extract(dd, pattern_d, 1).try_cast("int"),
            F.regexp_extract(dd, pattern_d, 2).try_cast("int"),
            F.regexp_extract(dd, pattern_d, 3).try_cast("int"),
            F.regexp_extract(tt, pattern_t, 1).try_cast("int"),
            F.regexp_extract(tt, pattern_t, 2).try_cast("int"),
            F.lit(0),
        )

    return items.select(
        "reply_id",
        "address",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        _padded(it["baseDate"], 8).alias("base_date"),
        _padded(it["baseTime"], 4).alias("base_time"),
        stamp(it["baseDate"], it["baseTime"]).alias("issue_at"),
        stamp(it["fcstDate"], it["fcstTime"]).alias("target_at"),
        it["category"].alias("category"),
        it["fcstValue"].alias("value"),
    )


def pivot_forecast(items: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with a column per known category: the value of its last item.

    Uses conditional ``max_by`` aggregates rather than ``pivot`` so the nine columns
    are fixed, unknown categories are ignored, and a key holding only unknown
    categories still gives a row of nulls.
    """
    cols = [
        F.max_by(F.when(F.col("category") == c, F.col("value")), F.when(F.col("category") == c, F.col("pos"))).alias(c)
        for c in FORECAST_CATEGORIES
    ]
    return items.groupBy(*keys).agg(*cols)


def geocode_coordinates(replies: DataFrame) -> DataFrame:
    """Address-search replies to ``reply_id, address, fetched_at, lat, lon``.

    From the first document: the road address's ``y``/``x`` when present, else the lot
    address's.  No document or unreadable numbers give nulls (never 0).
    """
    parsed = replies.select(
        "reply_id", "address", "fetched_at", F.from_json("body", GEOCODE_SCHEMA).alias("j")
    )
    first = F.get(F.col("j.documents"), 0)
    place = F.when(first["road_address"].isNotNull(), first["road_address"]).otherwise(first["address"])
    return parsed.select(
        "reply_id",
        "address",
        "fetched_at",
        V.to_double(place["y"]).alias("lat"),
        V.to_double(place["x"]).alias("lon"),
    )
