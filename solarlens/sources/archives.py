"""Archive files (landed as ``path, modified_at, length, content``) to typed tables.

Kinds are told apart by path: ``/archive/<kind>/...``.  Text archives are split into
lines inside each file's row; order-dependent rules (month headers carried down,
the last line of a file) are applied with array functions on that row, so file
order never depends on partitioning and no shuffle is needed until rows are joined
or aggregated.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from solarlens.functions import timekeys as T
from solarlens.functions import values as V
from solarlens.sources.text import decode_utf8, last_path_segment, trimmed_lines
from solarlens.sources.workbooks import workbook_rows

ARCHIVE_KINDS = ("asos", "sky", "uvab", "sunrise", "airq_final")
ASOS_COLUMNS = [
    "station_code", "datetime", "temperature", "accum_precipitation", "wind_dir", "wind_speed",
    "local_air_pressure", "sea_air_pressure", "humidity", "solar_radiation", "solar_rad_time",
]
WORKBOOK_COLUMNS = [
    "location", "station_code", "station_name", "datetime", "so2", "co", "o3", "no2", "pm10", "pm25", "address",
]
NETWORK_HEADER = "망"  # optional network column of finalised air-quality workbooks


def archive_kind(path: Column) -> Column:
    seg = F.regexp_extract(path, r"^/?archive/([^/]+)/", 1)
    return F.when(seg != "", seg)


def of_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.where(archive_kind(F.col("path")) == kind)


def inventory(files: DataFrame) -> DataFrame:
    """One row per archive file: ``path, kind, station_code, year, band, file_name, length``."""
    path = F.col("path")
    kind = archive_kind(path)
    station = F.regexp_extract(path, r"^/?archive/[^/]+/([^/]+)/", 1)
    year = F.regexp_extract(path, r"(?:^|/)(\d{4})(?:/|$)", 1)
    name = last_path_segment(path)
    band = F.when(name.contains("_UVA_"), F.lit("UVA")).when(name.contains("_UVB_"), F.lit("UVB"))
    return files.select(
        "path",
        kind.alias("kind"),
        F.when(kind.isin("asos", "sky", "uvab") & (station != ""), station).alias("station_code"),
        F.when(year != "", year.cast("int")).alias("year"),
        band.alias("band"),
        name.alias("file_name"),
        "length",
    )


@F.pandas_udf(StringType())
def decode_euc_kr(content: pd.Series) -> pd.Series:
    """Decode EUC-KR bytes (vectorised per Arrow batch); undecodable bytes are replaced."""
    return content.map(lambda b: None if b is None else bytes(b).decode("euc-kr", errors="replace"))


def _lines_with_numbers(files: DataFrame, text: Column) -> DataFrame:
    """One row per line of each file: ``path, line_no`` (1-based) and the raw ``line``."""
    return files.select("path", F.posexplode(F.split(text, "\n")).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def asos_lines(files: DataFrame) -> DataFrame:
    """Surface-weather CSV lines after each file's header, tagged ``well_formed``.

    A line is well formed when it is not empty and has exactly 11 comma-separated
    fields; the test is an explicit column, so it holds whatever columns a query reads.
    """
    text = F.regexp_replace(decode_euc_kr(F.col("content")), "\r", "")
    lines = _lines_with_numbers(of_kind(files, "asos"), text).where(F.col("line_no") > 1)
    lines = lines.where(F.trim("line") != "")
    fields = F.split(F.col("line"), ",", -1)
    return lines.withColumn("fields", fields).withColumn("well_formed", F.size("fields") == 11)


def asos_rows(lines: DataFrame) -> DataFrame:
    """Well-formed surface-weather lines to the typed minute table."""
    f = F.col("fields")
    good = lines.where("well_formed")
    return good.select(
        F.trim(F.get(f, 0)).alias("station_code"),
        T.parse_minute(F.trim(F.get(f, 1))).alias("datetime"),
        *[V.to_double(F.get(f, i)).alias(name) for i, name in enumerate(ASOS_COLUMNS) if i >= 2],
    )


def asos_malformed(lines: DataFrame) -> DataFrame:
    """Malformed surface-weather lines with their path and 1-based line number."""
    return lines.where(~F.col("well_formed")).select("path", "line_no", "line")


def sky_rows(files: DataFrame) -> DataFrame:
    """Sky-condition archive lines to ``station_code, datehour, sky``.

    A line holding ``Start : yyyyMM..`` sets the month for the lines below it; a line of
    only commas and blanks ends the useful part of the file.  Other ``day,hhmm,value``
    lines under a month give rows; lines that do not parse are skipped.
    """
    sky = of_kind(files, "sky").select(
        F.regexp_extract("path", r"/sky/([^/]+)/", 1).alias("station_code"),
        trimmed_lines(decode_utf8(F.col("content"))).alias("lines"),
    )
    lines = F.col("lines")
    ended = F.array_position(
        F.transform(lines, lambda l: l.rlike(r"^[,\s]+$") & l.contains(",")), F.lit(True)
    ).cast("int")
    useful = F.when(ended > 0, F.slice(lines, 1, ended - 1)).otherwise(lines)
    staged = sky.select("station_code", useful.alias("lines"))
    indexed = F.transform(F.col("lines"), lambda l, i: F.struct(i.alias("pos"), l.alias("line")))
    months = F.filter(
        F.transform(indexed, lambda x: F.struct(
            x["pos"].alias("pos"), F.regexp_extract(x["line"], r"Start\s*:\s*(\d{6})", 1).alias("ym")
        )),
        lambda m: m["ym"] != "",
    )
    staged = staged.withColumn("_months", months)
    per_line = F.transform(
        F.col("lines"),
        lambda l, i: F.struct(
            l.alias("line"),
            F.try_element_at(F.filter(F.col("_months"), lambda m: m["pos"] < i), F.lit(-1))["ym"].alias("ym"),
        ),
    )
    # _months is referenced outside the lambda as well, so the optimizer keeps it as a
    # computed column instead of re-deriving it for every line.
    per_line = F.when(F.size(F.col("_months")) > 0, per_line)
    rows = staged.select("station_code", F.explode(per_line).alias("r")).where(
        F.col("r.ym").isNotNull() & ~F.col("r.line").contains("Start")
    )
    parts = F.split(F.col("r.line"), ",", -1)
    ym = F.col("r.ym")
    day = V.to_int(F.get(parts, 0))
    hhmm = V.to_int(F.get(parts, 1))
    value = F.split_part(F.trim(F.get(parts, 2)), F.lit("."), F.lit(1))
    datehour = F.try_make_timestamp_ntz(
        F.substring(ym, 1, 4).cast("int"), F.substring(ym, 5, 2).cast("int"), day,
        F.floor(hhmm / 100).cast("int"), F.lit(0), F.lit(0),
    )
    typed = rows.select(
        "station_code",
        F.when(F.size(parts) == 3, datehour).alias("datehour"),
        F.when(V.is_number(F.get(parts, 2)), V.to_int(value)).alias("sky"),
    )
    return typed.where(F.col("datehour").isNotNull() & F.col("sky").isNotNull())


def uvab_rows(files: DataFrame) -> DataFrame:
    """Hourly UVA/UVB archive lines to ``station_code, band, datehour, sum, max``.

    A line counts when its first field is an integer and the next two are numbers.
    ``datehour`` is the ``yyyyMMddHH`` field as ``yyyy-MM-dd HH`` text with hour 24
    kept, except that the last counted line of each file is always given hour 23.
    """
    uv = of_kind(files, "uvab").select(
        F.regexp_extract("path", r"/uvab/([^/]+)/", 1).alias("station_code"),
        F.regexp_extract(last_path_segment(F.col("path")), r"_(UV[AB])_", 1).alias("band"),
        trimmed_lines(decode_utf8(F.col("content"))).alias("lines"),
    ).where(F.col("band") != "")
    counted = F.filter(
        F.transform(F.col("lines"), lambda l: F.split(l, ",", -1)),
        lambda p: (F.size(p) >= 3) & F.trim(F.get(p, 0)).rlike(V.INTEGER_PATTERN)
        & V.is_number(F.get(p, 1)) & V.is_number(F.get(p, 2)),
    )
    staged = uv.select("station_code", "band", counted.alias("rows"))
    n = F.size("rows")
    with_pos = staged.select(
        "station_code", "band", n.alias("n"), F.posexplode("rows").alias("pos", "p")
    )
    stamp = F.trim(F.get(F.col("p"), 0))
    dh = T.compact_to_dh(stamp)
    last = F.col("pos") == F.col("n") - 1
    return with_pos.select(
        "station_code",
        "band",
        F.when(last, F.concat(F.substring(dh, 1, 11), F.lit("23"))).otherwise(dh).alias("datehour"),
        V.to_double(F.get(F.col("p"), 1)).alias("sum"),
        V.to_double(F.get(F.col("p"), 2)).alias("max"),
    )


def merge_uvab(rows: DataFrame) -> DataFrame:
    """Full outer join of UVA and UVB rows on station and hour; repeated keys multiply."""
    uva = rows.where(F.col("band") == "UVA").select(
        "station_code", "datehour", F.col("sum").alias("sum_uva"), F.col("max").alias("max_uva")
    )
    uvb = rows.where(F.col("band") == "UVB").select(
        "station_code", "datehour", F.col("sum").alias("sum_uvb"), F.col("max").alias("max_uvb")
    )
    return uva.join(uvb, ["station_code", "datehour"], "full_outer").select(
        "station_code", "datehour", "sum_uva", "max_uva", "sum_uvb", "max_uvb"
    )


def sunrise_rows(files: DataFrame) -> DataFrame:
    """Headerless ``date,rise,culmination,set`` lines to a typed daily table."""
    lines = _lines_with_numbers(of_kind(files, "sunrise"), decode_utf8(F.col("content")))
    lines = lines.where(F.trim("line") != "")
    parts = F.split(F.col("line"), ",", -1)
    four = lines.withColumn("p", parts).where(F.size("p") == 4)
    return four.select(
        T.parse_date(F.trim(F.get(F.col("p"), 0))).alias("date"),
        F.get(F.col("p"), 1).alias("rise"),
        F.get(F.col("p"), 2).alias("culmination"),
        F.get(F.col("p"), 3).alias("set"),
    )


def workbook_records(files: DataFrame) -> DataFrame:
    """Finalised air-quality workbooks to hourly rows, keeping ``station_name``.

    The first sheet row is the header; a column headed ``망`` is dropped and the other
    eleven are named by position.  ``datetime`` fixes hour 24 to midnight of the next
    day.  Also keeps ``path``, ``modified_at`` and ``row_pos`` for later merges.
    """
    rows = workbook_rows(of_kind(files, "airq_final").where(F.lower("path").endswith(".xlsx")))
    data = rows.where(F.col("row_pos") > 0).withColumn("net", F.array_position("header", NETWORK_HEADER).cast("int"))
    cells = F.col("cells")
    net = F.coalesce(F.col("net"), F.lit(0))
    kept = F.when(
        net > 0,
        F.concat(F.slice(cells, 1, net - 1), F.slice(cells, net + 1, F.greatest(F.size(cells) - net, F.lit(0)))),
    ).otherwise(cells)
    named = data.select("path", "modified_at", "row_pos", kept.alias("c"))
    c = F.col("c")
    typed = named.select(
        "path", "modified_at", "row_pos",
        F.get(c, 0).alias("location"),
        F.get(c, 1).alias("station_code"),
        F.get(c, 2).alias("station_name"),
        T.compact_hour24(F.trim(F.get(c, 3))).alias("datetime"),
        *[V.to_double(F.get(c, i)).alias(n) for i, n in enumerate(WORKBOOK_COLUMNS) if 4 <= i <= 9],
        F.get(c, 10).alias("address"),
    )
    return typed


def workbook_table(records: DataFrame) -> DataFrame:
    """Workbook records in the finalised air-quality table layout."""
    return records.select(
        V.join_names(F.col("location"), F.col("station_name")).alias("location"),
        "station_code", "datetime", "so2", "co", "o3", "no2", "pm10", "pm25", "address",
    )
