"""Spectrometer jobs over a folder of landed tables.

Each function takes a session and the folder holding ``spectra_files.parquet`` and
returns a DataFrame; nothing is collected.  Parsing and metrics run row-local, so
the whole path from landed bytes to metrics has no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from solarlens.functions.weights import actinic_uv, erythemal, vitamin_d, vitamin_d_stepped
from solarlens.operators.spectral import Band, band_irradiance, light_metrics_table, weighted_spectrum, with_light_metrics
from solarlens.session import keep_filters_above, read_table, run_dir, spread_over_cores
from solarlens.sinks.tables import move_folder, path_exists, write_parquet
from solarlens.sources.spectra import ENTRY_FIELDS, isd_files, jaz_files, parse_isd, parse_jaz


def landed_spectra(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spectra_files")


def isd_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every landed ISD file parsed into one entry row."""
    return parse_isd(spread_over_cores(isd_files(landed_spectra(spark, root))))


def valid_entries(spark: SparkSession, root: str) -> DataFrame:
    return isd_entries(spark, root).where("valid")


def valid_entries_with_metrics(spark: SparkSession, root: str) -> DataFrame:
    return with_light_metrics(valid_entries(spark, root))


def isd_entry_parse(spark: SparkSession, root: str) -> DataFrame:
    """Landed ISD files to typed entries: validity, sections, time, CCD temperatures, spectrum."""
    return isd_entries(spark, root).select(*ENTRY_FIELDS)


def jaz_spectra_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed Jaz text files to spectra, valid only after the processed-data begin marker."""
    return parse_jaz(spread_over_cores(jaz_files(landed_spectra(spark, root))))


def entry_light_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The 15 visible-band and UV metrics of every valid ISD entry."""
    return with_light_metrics(valid_entries(spark, root).select("file_id", "spectrum")).drop("spectrum")


def spectra_to_light_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every ISD file, valid or not, with its entry fields and 15 light metrics."""
    base = run_dir(spark, "spectra_to_light_metrics")
    return update_light_metrics(landed_spectra(spark, root), f"{base}/table", f"{base}/quarantine")


def update_light_metrics(files: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add the files of new paths to the light-metrics table and return the whole table.

    The table is partitioned by load and ``measured_date``.  Paths already written are neither
    parsed nor written again, so a run with nothing new changes nothing.  Invalid files stay in
    the table and are also listed, with path and error, in ``quarantine``.  A load appears by
    one rename: a run stopped midway leaves no part of it, and the next run loads its files.
    """
    spark = files.sparkSession
    schema = light_metrics_table(parse_isd(isd_files(files).limit(0))).schema
    stored = StructType([*schema, StructField("load", IntegerType())])
    new = isd_files(files)
    load = 1
    if path_exists(spark, table):
        written = spark.read.schema(stored).parquet(table)
        load += written.agg(F.max("load")).first()[0] or 0
        new = new.join(written.select(F.col("file_path").alias("path")), "path", "left_anti")
    staged = f"{table}/_staging-{uuid.uuid4().hex[:12]}"
    rows = light_metrics_table(parse_isd(spread_over_cores(new)))
    # The finished rows are narrow: bringing those of a date together costs little and saves small files.
    rows.hint("rebalance", "measured_date").write.partitionBy("measured_date").parquet(staged)
    added = spark.read.schema(schema).parquet(staged)
    write_parquet(added.where("not valid").select("file_id", "file_path", "error"), f"{quarantine}/load={load}", mode="overwrite")
    if not added.isEmpty():
        move_folder(spark, staged, f"{table}/load={load}")
    return spark.read.schema(stored).parquet(table).select(*schema.names)


# Bands evaluated by the band-irradiance report: (lo, hi, weighting, rule).
REPORT_BANDS = [
    Band("b1", 280, 315, "none", "rect"),
    Band("b2", 280, 400, "ery", "trapezoid"),
    Band("b3", 200, 400, "actinic_uv", "trapezoid"),
    Band("b4", 380, 780, "none", "trapezoid"),
    Band("b5", 252, 330, "vitd", "trapezoid"),
    Band("b6", 780, 900, "none", "trapezoid"),
]


def band_irradiance_report(spark: SparkSession, root: str) -> DataFrame:
    """Integrals of every valid spectrum over the report bands, one row per entry and band."""
    return band_irradiance(valid_entries(spark, root), REPORT_BANDS)


def measured_wavelengths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct wavelengths of all valid ISD and Jaz spectra."""
    # Fenced so that neither ``valid`` nor the non-empty test Spark infers for ``explode``
    # is pushed below the parse, which would evaluate the parse a second time.
    isd = keep_filters_above(valid_entries(spark, root).select("spectrum")).select(F.explode("spectrum").alias("s"))
    jaz = keep_filters_above(jaz_spectra_ingest(spark, root).select("valid", "spectrum")).where("valid").select(
        F.explode("spectrum").alias("s"))
    return isd.unionByName(jaz).select(F.col("s.wl").alias("wl")).where(F.col("wl").isNotNull()).distinct()


def action_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every action curve evaluated at every measured wavelength."""
    wl = F.col("wl")
    return measured_wavelengths(spark, root).select(
        "wl",
        erythemal(wl).alias("ery"),
        vitamin_d_stepped(wl).alias("vitd_step"),
        vitamin_d(wl).alias("vitd_interp"),
        actinic_uv(wl).alias("actinic"),
    )


def weighted_spectrum_report(spark: SparkSession, root: str) -> DataFrame:
    """Erythemal and actinic weighting of every sample of every valid spectrum."""
    return weighted_spectrum(valid_entries(spark, root), ["ery", "actinic_uv"])
