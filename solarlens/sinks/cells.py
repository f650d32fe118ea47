"""Wide-column cell store for spectrometer entries, kept as a date-partitioned Parquet table.

A row is one measurement minute (``row_key`` = ``yyyy-MM-dd HHmm``); its cells are
``(family, qualifier, value)`` with families ``measurement_conditions``, ``results``,
``general_information``, ``sp_ird`` and ``uv``.  Each cell also carries the version of
the entry that wrote it (``version_at``, ``version_path``), so the newest entry of a
minute replaces the whole row no matter in which order batches arrive.

Rewrites touch only the date partitions a batch affects: merged rows are written to
a staging folder, whose partitions are then moved into the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarlens.functions.weights import wavelength_key
from solarlens.operators.spectral import METRICS
from solarlens.session import keep_filters_above, stored
from solarlens.sinks.tables import finish_replacements, path_exists, replace_partitions

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "date"]
STORE_SCHEMA = (
    "row_key string, family string, qualifier string, value string, "
    "version_at timestamp_ntz, version_path string, date date"
)
OVERSIZED_SP_IRD = 2000


def row_key(measured_at) -> F.Column:
    """Minute key ``yyyy-MM-dd HHmm`` of a measurement time."""
    return F.date_format(measured_at, "yyyy-MM-dd HHmm")


def newest_entries(entries: DataFrame) -> DataFrame:
    """Valid entries with metrics to one row for each minute, its newest entry with an array of cells.

    Entries without a time are skipped.  The newest is the last by time, then path.
    """
    def section(name: str) -> F.Column:
        return F.transform(
            F.map_entries(F.col(name)),
            lambda e: F.struct(F.lit(name).alias("family"), e["key"].alias("qualifier"), e["value"].alias("value")),
        )

    spectrum = F.zip_with(
        F.col("spectrum"), F.col("ird_text"),
        lambda s, t: F.struct(F.lit("sp_ird").alias("family"), wavelength_key(s["wl"]).alias("qualifier"),
                              t.alias("value")),
    )
    uv = F.filter(
        F.array(*[
            F.struct(F.lit("uv").alias("family"), F.lit(m).alias("qualifier"), F.col(m).cast("string").alias("value"))
            for m in METRICS
        ]),
        lambda c: c["value"].isNotNull(),
    )
    cells = F.concat(
        section("measurement_conditions"), section("results"), section("general_information"), spectrum, uv
    )
    timed = keep_filters_above(entries).where(F.col("measured_at").isNotNull())
    minutes = timed.select(
        row_key(F.col("measured_at")).alias("row_key"),
        F.col("measured_at").alias("version_at"),
        F.col("file_path").alias("version_path"),
        F.to_date("measured_at").alias("date"),
        cells.alias("cells"),
    )
    latest = Window.partitionBy("row_key").orderBy(F.desc("version_at"), F.desc("version_path"))
    return minutes.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n")


def _read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def upsert_entries(spark: SparkSession, store: str, entries: DataFrame) -> None:
    """Upsert entries into the cell store, creating it when absent.

    Entries are chosen before they are taken apart into cells: an incoming entry replaces the
    whole row of its minute unless the stored one is newer.  Only dates touched by the batch are
    read and rewritten.  Rerunning the same batch, or splitting the input into batches in any
    order, yields the same store.
    """
    finish_replacements(spark, store)
    new = stored(newest_entries(entries))
    columns = ["row_key", "family", "qualifier", "value", "version_at", "version_path", "date"]

    def as_cells(rows: DataFrame) -> DataFrame:
        return rows.select("row_key", "version_at", "version_path", "date", F.inline("cells")).select(*columns)

    if not path_exists(spark, store):
        # Entries are dealt out whole: taken apart, they have hundreds of rows each.
        replace_partitions(spark, store, as_cells(new.repartitionByRange("date", "row_key")), "date", dealt=True)
        return
    existing = _read_store(spark, store).join(new.select("date").distinct(), "date", "left_semi")
    versions = existing.groupBy("row_key").agg(F.max(F.struct("version_at", "version_path")).alias("_stored"))
    winners = new.join(versions, "row_key", "left").where(
        F.col("_stored").isNull() | (F.struct("version_at", "version_path") >= F.col("_stored"))).drop("_stored")
    untouched = existing.join(winners.select("row_key"), "row_key", "left_anti").select(*columns)
    replace_partitions(spark, store, untouched.unionByName(as_cells(winners)), "date")


def purge_oversized(spark: SparkSession, store: str, dates: DataFrame, limit: int = OVERSIZED_SP_IRD) -> None:
    """On the listed dates, drop the ``sp_ird`` cells of rows holding more than ``limit`` of them.

    Other families stay, and a date left without cells is removed.  Only dates that hold an
    oversized spectrum are rewritten.  Running it twice equals running it once.
    """
    finish_replacements(spark, store)
    listed = dates.select(F.col("date").cast("date").alias("date")).distinct()
    spectrum = _read_store(spark, store).where(F.col("family") == "sp_ird").join(listed, "date", "left_semi")
    oversized = stored(spectrum.groupBy("date", "row_key").count().where(F.col("count") > limit).select("date", "row_key", F.lit("sp_ird").alias("family")))
    if oversized.isEmpty():
        return
    concerned = oversized.select("date").distinct()
    kept = _read_store(spark, store).join(concerned, "date", "left_semi").join(oversized.drop("date"), ["row_key", "family"], "left_anti")
    replace_partitions(spark, store, kept, "date", listed=concerned)


def read_cells(spark: SparkSession, store: str) -> DataFrame:
    """Every cell of the store in the public layout."""
    return _read_store(spark, store).select(*CELL_COLUMNS)


def spectrum_of_minutes(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    """Stored spectra of the listed minute keys: ``row_key, wl, ird``; absent keys give nothing."""
    # The date is part of the key; joining on it too lets Spark skip the other dates' partitions.
    wanted = keys.select("row_key", F.to_date(F.substring("row_key", 1, 10)).alias("date")).distinct()
    cells = _read_store(spark, store).where(F.col("family") == "sp_ird").join(wanted, ["row_key", "date"], "left_semi")
    return cells.select(
        "row_key",
        F.translate("qualifier", "_", ".").try_cast("double").alias("wl"),
        F.col("value").try_cast("double").alias("ird"),
    )
