"""Jobs over parsed spectrometer entries: exports, documents, cells and daily summaries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solarlens.functions import timekeys as T
from solarlens.functions import values as V
from solarlens.functions.calendar import with_clear_flag
from solarlens.functions.weights import erythemal
from solarlens.operators import entries as E
from solarlens.operators.latest import pick_per_key
from solarlens.operators.spectral import light_metrics_table
from solarlens.plans.spectra import isd_entries, landed_spectra, valid_entries_with_metrics
from solarlens.session import keep_filters_above, run_dir
from solarlens.sinks import cells as C
from solarlens.sinks.tables import write_csv, write_json_lines
from solarlens.sources.text import path_segment_after

SUMMARY_COLUMNS = ["time", "illum", "cct", "swr", "uva", "uvb", "euva", "euvb", "uvi", "auv"]


def light_summary(entries: DataFrame) -> DataFrame:
    """One summary row per valid entry: time, illuminance and colour temperature as read, and metrics."""
    return entries.select(
        F.date_format("measured_at", "yyyy-MM-dd HH:mm:ss").alias("time"),
        V.to_double(F.try_element_at(F.col("results"), F.lit("Photometric"))).alias("illum"),
        V.to_double(F.try_element_at(F.col("results"), F.lit("CCT"))).alias("cct"),
        "swr", "uva", "uvb", "euva", "euvb", "uvi", "auv",
    )


def light_summary_export(spark: SparkSession, root: str) -> DataFrame:
    """The light summary of every valid entry, as written to the CSV export."""
    folder = f"{run_dir(spark, 'light_summary_export')}/csv"
    rows = light_summary(valid_entries_with_metrics(spark, root))
    if not write_csv(rows, folder, header=True, mode="overwrite", single_file=True):
        return spark.createDataFrame([], rows.schema)
    return spark.read.schema(rows.schema).option("header", "true").csv(folder)


def light_flat_records(spark: SparkSession, root: str) -> DataFrame:
    """Every valid entry as one wide record of renamed instrument, colour, TM-30 and derived fields."""
    return E.flat_records(valid_entries_with_metrics(spark, root))


def entry_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every valid entry as a nested document with store-safe wavelength keys, as stored in its collection."""
    docs = E.documents(valid_entries_with_metrics(spark, root))
    return store_documents(docs, f"{run_dir(spark, 'entry_documents')}/documents")


def entry_json_views(spark: SparkSession, root: str) -> DataFrame:
    """Every valid entry as JSON text for web clients: one row with its headers and metrics, one with its spectrum."""
    return E.json_views(valid_entries_with_metrics(spark, root), ("basic", "ird"))


def store_documents(docs: DataFrame, collection: str) -> DataFrame:
    """Append documents as JSON lines to a collection folder and return the stored collection."""
    write_json_lines(docs, collection)
    return stored_documents(docs.sparkSession, collection, docs.schema)


def stored_documents(spark: SparkSession, collection: str, schema: StructType) -> DataFrame:
    """The documents of a collection folder read with their schema (empty when none were written)."""
    try:
        return spark.read.schema(schema).json(collection)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def document_filter(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents with a UV index of at least 3 and a colour temperature above 6000 K.

    The documents are stored once, without their spectra, and the condition runs over the
    stored collection, so the spectral metrics are computed once per entry.
    """
    docs = E.documents(valid_entries_with_metrics(spark, root), "basic")
    stored = store_documents(docs, f"{run_dir(spark, 'document_filter')}/documents")
    uvi = F.try_element_at(F.col("data.uv"), F.lit("uvi"))
    cct = V.to_double(F.try_element_at(F.col("data.results"), F.lit("CCT")))
    return E.filter_documents(stored, (uvi >= 3) & (cct > 6000)).select(
        "file_id", "datetime", uvi.alias("uvi"), cct.alias("cct")
    )


SECTION_NAMES = ["measurement_conditions", "results", "general_information", "sp_ird", "uv", "bogus"]


def entry_section_entries(spark: SparkSession, root: str) -> DataFrame:
    """Key and value rows of each named section of every valid entry."""
    return E.section_entries(valid_entries_with_metrics(spark, root), SECTION_NAMES)


ATTRIBUTE_NAMES = ["IntegrationTime", "CCT", "Photometric", "Date", "Operator", "500", "280.5", "uvi", "Missing"]


def entry_attribute_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Named attributes of every valid entry, looked up across sections, spectrum and metrics."""
    return E.attribute_lookup(valid_entries_with_metrics(spark, root), ATTRIBUTE_NAMES)


def time_keys(entries: DataFrame) -> DataFrame:
    ts = F.col("measured_at")
    d = F.date_format(ts, "yyyy-MM-dd")
    t = F.date_format(ts, "HH:mm")
    dtsec = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    keyed = keep_filters_above(entries.select("file_id", "measured_at")).where(ts.isNotNull()).select(
        "file_id",
        T.minute_text(ts).alias("dt"),
        d.alias("d"),
        t.alias("t"),
        T.date_and_time_to_dh(d, t).alias("dh"),
        dtsec.alias("dtsec"),
    )
    return keyed.select(
        "file_id", "dt", "d", "t", "dh", "dtsec",
        T.drop_last3(F.col("dtsec")).alias("dt_cut"),
        T.drop_last3(F.col("d")).alias("ym"),
        T.year_of(F.col("d")).alias("year"),
        T.month_of(F.col("d")).alias("month"),
        T.day_of(F.col("d")).alias("day"),
        T.hour_of_time(F.col("t")).alias("hour"),
        T.minute_of_time(F.col("t")).alias("minute"),
        T.month_text(F.col("d")).alias("month_str"),
        T.floor_minutes(F.col("t"), 30).alias("t30"),
        T.floor_minutes(F.col("t"), 10).alias("t10"),
        T.season(T.month_of(F.col("d"))).alias("season"),
    )


def entry_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """String and integer time keys, floors and season of every timed entry."""
    return time_keys(isd_entries(spark, root))


def file_time_kst(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's UTC modification time as a Korean local minute string."""
    return landed_spectra(spark, root).select("file_id", T.utc_to_kst_text(F.col("modified_at")).alias("kst"))


def erythemal_matrix(entries: DataFrame) -> DataFrame:
    """Long form of the erythemally weighted spectrum matrix: ``measured_at, wl, value``.

    When several entries share a time, the one with the greatest path is kept.
    """
    timed = keep_filters_above(entries.select("measured_at", "file_path", "spectrum")).where(
        F.col("measured_at").isNotNull())
    kept = pick_per_key(timed, ["measured_at"], [F.col("file_path")], ["spectrum"])
    samples = kept.select("measured_at", F.inline("spectrum"))
    return samples.select("measured_at", "wl", (F.col("ird") * erythemal(F.col("wl"))).alias("value"))


def matrix_wide(long: DataFrame, times: list) -> DataFrame:
    """Pivot the long matrix to wavelengths as rows and the given times as columns."""
    return long.groupBy("wl").pivot("measured_at", times).agg(F.first("value"))


def spectrum_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Erythemally weighted spectra of all valid entries, wavelength against time (long form)."""
    return erythemal_matrix(isd_entries(spark, root).where("valid"))


def metrics_with_site(spark: SparkSession, root: str) -> DataFrame:
    table = light_metrics_table(isd_entries(spark, root)).where("valid")
    return table.withColumn("site", path_segment_after(F.col("file_path"), "spectra"))


def daily_doses(metrics: DataFrame) -> DataFrame:
    """Per site and day: minutes measured and UV doses (power held a minute, summed)."""
    needed = metrics.select("site", "measured_at", "file_path", "tuv", "euv", "duv", "uvi")
    timed = keep_filters_above(needed).where(F.col("measured_at").isNotNull()).withColumn(
        "minute", T.minute_floor(F.col("measured_at")))
    last = pick_per_key(
        timed, ["site", "minute"], [F.col("measured_at"), F.col("file_path")], ["tuv", "euv", "duv", "uvi"]
    )
    return last.groupBy("site", F.to_date("minute").alias("date")).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.sum(V.power_to_minute_energy(F.col("tuv"))).alias("tuv_j"),
        F.sum(V.power_to_minute_energy(F.col("euv"))).alias("euv_j"),
        F.sum(V.power_to_minute_energy(F.col("duv"))).alias("duv_j"),
        F.max("uvi").alias("max_uvi"),
    )


def site_daily_uv_dose(spark: SparkSession, root: str) -> DataFrame:
    """Daily UV doses per measuring site."""
    return daily_doses(metrics_with_site(spark, root))


def clear_day_comparison(metrics: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Per site, month and clear-day flag: entry count and mean UV index and visible shares."""
    flagged = with_clear_flag(metrics.withColumn("_d", F.to_date("measured_at")), "_d", calendar)
    return flagged.groupBy(
        "site", F.date_format("measured_at", "yyyy-MM").alias("month"), F.col("clear").cast("int").alias("clear")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("uvi").alias("mean_uvi"),
        F.avg("swr").alias("mean_swr"),
        F.avg("lwr").alias("mean_lwr"),
    )


def light_metrics_clear_days(spark: SparkSession, root: str) -> DataFrame:
    """Light metrics on clear-sky calendar days against other days, per site and month."""
    return clear_day_comparison(metrics_with_site(spark, root))


def build_cell_store(spark: SparkSession, root: str) -> str:
    """Upsert every valid entry into a new cell store under the shared folder; returns its path."""
    store = f"{run_dir(spark, 'cells')}/store"
    C.upsert_entries(spark, store, valid_entries_with_metrics(spark, root))
    return store


def entry_cells_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The cell store after upserting every valid entry."""
    return C.read_cells(spark, build_cell_store(spark, root))


def cell_day_purge(spark: SparkSession, root: str) -> DataFrame:
    """The cell store after purging oversized spectra on every stored date."""
    store = build_cell_store(spark, root)
    C.purge_oversized(spark, store, C.read_cells(spark, store).select("date").distinct())
    return C.read_cells(spark, store)


ABSENT_MINUTE = "1999-01-01 0000"


def minute_spectrum_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored spectra of every July 2019 minute of the store, plus one absent minute."""
    store = build_cell_store(spark, root)
    keys = C.read_cells(spark, store).where(
        F.col("date").between(F.lit("2019-07-01").cast("date"), F.lit("2019-07-31").cast("date"))
    ).select("row_key").distinct()
    absent = spark.createDataFrame([(ABSENT_MINUTE,)], "row_key string")
    return C.spectrum_of_minutes(spark, store, keys.unionByName(absent))


# Reference SQL (DuckDB) over ``spectra_files``.
FILE_TIME_KST_SQL = """
SELECT file_id, strftime(modified_at + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M') AS kst FROM spectra_files
"""
