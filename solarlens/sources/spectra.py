"""Readers for landed spectrometer files: ISD entries and Jaz text spectra.

Each landed file is one row holding its bytes.  Parsing stays inside the row with
higher-order array functions (``split``, ``filter``, ``transform``, ``slice``), so a
file is parsed by exactly one task, nothing is exploded or shuffled, and the cost is
linear in the file size.  The spectrum type is ``array<struct<wl:double,ird:double>>``
in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarlens.functions.values import to_double
from solarlens.sources.text import _BLANKS, decode_utf8, last_path_segment, trimmed_lines

# ISD section header lines and the entry fields they fill.
ISD_SECTIONS = {
    "[Measurement Conditions]": "measurement_conditions",
    "[Results]": "results",
    "[General Information]": "general_information",
    "Data": "data",
}
ISD_FIRST_LINE = "[Curve Information]"
JAZ_BEGIN = ">>>>>Begin Processed Spectral Data<<<<<"

SPECTRUM_TYPE = "array<struct<wl:double,ird:double>>"
MAP_TYPE = "map<string,string>"


_KNOWN_HEADER = "|".join(
    ["\\[Measurement Conditions\\]", "\\[Results\\]", "\\[General Information\\]", "Data"]
)


def _section_lines(text: Column, header: str) -> Column:
    """Trimmed lines owned by every occurrence of the section ``header``, in file order.

    A section runs from its header line to the next known header line or the end of
    the text; unknown ``[..]`` lines do not end it.  One regular-expression pass per
    section, with no lambda that refers back to the whole file.
    """
    escaped = header.replace("[", "\\[").replace("]", "\\]")
    pattern = (
        rf"(?ms)^[ \t]*{escaped}[ \t]*$(.*?)(?=^[ \t]*(?:{_KNOWN_HEADER})[ \t]*$|\z)"
    )
    bodies = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.flatten(F.transform(bodies, lambda b: trimmed_lines(b)))


def _by_key_then_pos(pairs: Column) -> Column:
    return F.array_sort(
        F.transform(pairs, lambda p, i: F.struct(p["k"].alias("k"), i.alias("pos"), p["v"].alias("v")))
    )


def _key_value_pairs(section_lines: Column) -> Column:
    """``key [unit]=value`` lines to ``array<struct<k, v>>`` in file order.

    The key is the trimmed text before the first ``[`` or ``=``; the value the trimmed
    text after the first ``=``.
    """
    return F.transform(
        F.filter(section_lines, lambda line: F.instr(line, "=") > 0),
        lambda line: F.struct(
            F.btrim(F.regexp_extract(line, r"^([^\[=]*)", 1), F.lit(_BLANKS)).alias("k"),
            F.btrim(F.substr(line, F.instr(line, "=") + 1), F.lit(_BLANKS)).alias("v"),
        ),
    )


def last_value_map(pairs: Column) -> Column:
    """Key/value pairs to a map in which a repeated key keeps its last value.

    Pairs are sorted by (key, position) and an entry is kept when the next one has a
    different key, an O(n log n) pass whose lambdas only see neighbouring elements.
    """
    srt = _by_key_then_pos(pairs)
    last = F.filter(
        F.zip_with(srt, F.slice(srt, 2, F.size(srt)), lambda cur, nxt: F.when(
            nxt.isNull() | (nxt["k"] != cur["k"]), F.struct(cur["k"].alias("k"), cur["v"].alias("v"))
        )),
        lambda e: e.isNotNull(),
    )
    return F.map_from_entries(last)


def sorted_samples(samples: Column) -> Column:
    """Samples tagged with their position and sorted by (wl, pos); input of :func:`dedupe_samples`."""
    return F.array_sort(
        F.transform(samples, lambda s, i: F.struct(s["wl"].alias("wl"), i.alias("pos"), s.alias("s")))
    )


def dedupe_samples(samples: Column, srt: Column) -> Column:
    """Keep each wavelength once, at its first position and with its last value.

    ``samples`` is an array of structs with a ``wl`` field, in file order, and ``srt``
    its :func:`sorted_samples`.  Spectra without repeats pass through unchanged;
    otherwise each run of equal wavelengths in the sorted copy gives its first position
    and its last sample, in O(n log n).  Lambdas compare neighbours only.
    """
    wls = F.transform(samples, lambda s: s["wl"])
    following = F.slice(srt, 2, F.size(srt))
    starts = F.concat(
        F.slice(srt, 1, 1),
        F.filter(F.zip_with(following, srt, lambda cur, prev: F.when(cur["wl"] != prev["wl"], cur)),
                 lambda e: e.isNotNull()),
    )
    ends = F.filter(
        F.zip_with(srt, following, lambda cur, nxt: F.when(nxt.isNull() | (nxt["wl"] != cur["wl"]), cur)),
        lambda e: e.isNotNull(),
    )
    merged = F.array_sort(
        F.zip_with(starts, ends, lambda a, b: F.struct(a["pos"].alias("pos"), b["s"].alias("s")))
    )
    deduped = F.transform(merged, lambda m: m["s"])
    return F.when(F.size(F.array_distinct(wls)) == F.size(wls), samples).otherwise(deduped)


def _numeric_pairs(lines: Column, sep_regex: str) -> Column:
    """Lines made of exactly two numbers separated by ``sep_regex``, as samples.

    Each sample keeps ``txt``, the irradiance as written in the file.
    """
    parts = F.transform(lines, lambda line: F.split(line, sep_regex))
    good = F.filter(
        parts,
        lambda p: (F.size(p) == 2)
        & to_double(F.get(p, 0)).isNotNull()
        & to_double(F.get(p, 1)).isNotNull(),
    )
    return F.transform(
        good,
        lambda p: F.struct(
            to_double(F.get(p, 0)).alias("wl"),
            to_double(F.get(p, 1)).alias("ird"),
            F.get(p, 1).alias("txt"),
        ),
    )


def _measured_at(date_text: Column, time_text: Column) -> Column:
    """``M/d/yyyy`` and ``h:mm:ss AM|PM`` texts to a timestamp without zone, else null.

    Built from the parsed fields with ``try_make_timestamp_ntz`` so the result does not
    depend on the session time zone.
    """
    dm = F.regexp_extract(date_text, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 1)
    dd = F.regexp_extract(date_text, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 2)
    dy = F.regexp_extract(date_text, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3)
    t_re = r"^(\d{1,2}):(\d{2}):(\d{2})\s*([AaPp][Mm])$"
    th = F.regexp_extract(time_text, t_re, 1).try_cast("int")
    tmin = F.regexp_extract(time_text, t_re, 2).try_cast("int")
    ts = F.regexp_extract(time_text, t_re, 3).try_cast("int")
    pm = F.upper(F.regexp_extract(time_text, t_re, 4)) == "PM"
    hour24 = F.when(th.between(1, 12), F.pmod(th, F.lit(12)) + F.when(pm, 12).otherwise(0))
    return F.try_make_timestamp_ntz(
        dy.try_cast("int"), dm.try_cast("int"), dd.try_cast("int"), hour24, tmin, ts
    )


def _first_token_number(text: Column) -> Column:
    return F.regexp_extract(text, r"^\s*(\S+)", 1).try_cast("double")


ENTRY_FIELDS = [
    "file_id", "file_path", "file_name", "valid", "error", "measured_at", "ccd_temp", "dc_ccd_temp",
    "measurement_conditions", "results", "general_information", "spectrum",
]


def _plain_spectrum(samples: Column) -> Column:
    return F.transform(samples, lambda x: F.struct(x["wl"].alias("wl"), x["ird"].alias("ird")))


def _first_line_is(content: Column, marker: str) -> Column:
    """Whether the first trimmed line of a file is ``marker``."""
    first = F.btrim(F.substring_index(decode_utf8(content), "\n", 1), F.lit(_BLANKS))
    return F.coalesce(first == F.lit(marker), F.lit(False))


def parse_isd(files: DataFrame) -> DataFrame:
    """Parse landed ISD files into entries.

    ``files`` has ``file_id``, ``path`` and ``content`` (binary).  Returns one row per
    file with ``file_id, file_path, file_name, valid, error, measured_at, ccd_temp,
    dc_ccd_temp, measurement_conditions, results, general_information, spectrum`` and
    ``ird_text``, the irradiance texts as written, aligned with ``spectrum``.
    A file is valid iff its first trimmed line is ``[Curve Information]``; invalid
    rows keep an ``error`` and have null sections and spectrum.

    Intermediate arrays are bound to columns between projections so that each is
    computed once per file, and no lambda refers to a whole-file array, so the cost
    stays linear in the file size however the optimizer rearranges the projections.
    """
    text = F.col("_text")
    staged = files.select(
        "file_id",
        F.col("path").alias("file_path"),
        _first_line_is(F.col("content"), ISD_FIRST_LINE).alias("valid"),
        decode_utf8(F.col("content")).alias("_text"),
    )
    split = staged.select(
        "file_id",
        "file_path",
        "valid",
        _key_value_pairs(_section_lines(text, "[Measurement Conditions]")).alias("_mc"),
        _key_value_pairs(_section_lines(text, "[Results]")).alias("_res"),
        _key_value_pairs(_section_lines(text, "[General Information]")).alias("_gi"),
        _numeric_pairs(_section_lines(text, "Data"), "\t").alias("_samples"),
    )
    mapped = split.select(
        "file_id",
        "file_path",
        "valid",
        last_value_map(F.col("_mc")).alias("measurement_conditions"),
        last_value_map(F.col("_res")).alias("results"),
        last_value_map(F.col("_gi")).alias("general_information"),
        "_samples",
        sorted_samples(F.col("_samples")).alias("_srt"),
    )
    gi = F.col("general_information")
    mc = F.col("measurement_conditions")
    ok = F.col("valid")
    entries = mapped.select(
        "file_id",
        "file_path",
        last_path_segment(F.col("file_path")).alias("file_name"),
        "valid",
        F.when(~ok, F.lit("first line is not " + ISD_FIRST_LINE)).alias("error"),
        F.when(ok, _measured_at(F.try_element_at(gi, F.lit("Date")), F.try_element_at(gi, F.lit("Time")))).alias(
            "measured_at"
        ),
        F.when(ok, _first_token_number(F.try_element_at(mc, F.lit("CCDTemperature")))).alias("ccd_temp"),
        F.when(ok, _first_token_number(F.try_element_at(mc, F.lit("DCCCDTemperature")))).alias("dc_ccd_temp"),
        F.when(ok, mc).alias("measurement_conditions"),
        F.when(ok, F.col("results")).alias("results"),
        F.when(ok, gi).alias("general_information"),
        F.when(ok, dedupe_samples(F.col("_samples"), F.col("_srt"))).alias("_spectrum"),
    ).select(
        *ENTRY_FIELDS[:-1],
        _plain_spectrum(F.col("_spectrum")).alias("spectrum"),
        F.transform(F.col("_spectrum"), lambda x: x["txt"]).alias("ird_text"),
    )
    return entries


def parse_jaz(files: DataFrame) -> DataFrame:
    """Parse landed Jaz text files into spectra.

    Valid iff some trimmed line equals the processed-data begin marker; the spectrum
    is every later line of exactly two whitespace-separated numbers, in file order.
    Returns ``file_id, file_path, valid, spectrum, n_samples``.
    """
    lines = F.col("_lines")
    staged = files.select(
        "file_id",
        F.col("path").alias("file_path"),
        trimmed_lines(decode_utf8(F.col("content"))).alias("_lines"),
    ).withColumn("_begin", F.array_position(lines, JAZ_BEGIN).cast("int"))
    begin = F.col("_begin")
    after = F.slice(lines, begin + 1, F.greatest(F.size(lines) - begin, F.lit(0)))
    samples = staged.select(
        "file_id",
        "file_path",
        (begin > 0).alias("valid"),
        F.when(begin > 0, _numeric_pairs(after, r"\s+")).alias("_samples"),
    ).withColumn("_srt", sorted_samples(F.col("_samples")))
    return samples.select(
        "file_id",
        "file_path",
        "valid",
        _plain_spectrum(F.when(F.col("valid"), dedupe_samples(F.col("_samples"), F.col("_srt")))).alias("spectrum"),
    ).select(
        "file_id", "file_path", "valid", "spectrum",
        F.when(F.col("valid"), F.size("spectrum")).otherwise(F.lit(0)).cast("int").alias("n_samples"),
    )


def isd_files(files: DataFrame) -> DataFrame:
    """Landed files whose path ends in ``.ISD``, any case."""
    return files.where(F.lower(F.col("path")).endswith(".isd"))


def jaz_files(files: DataFrame) -> DataFrame:
    """Landed files whose path ends in ``.txt``, any case."""
    return files.where(F.lower(F.col("path")).endswith(".txt"))
