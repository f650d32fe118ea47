"""Logger jobs run over landed tables: each runs its stream to completion and returns the table.

Every run writes its checkpoint and tables to a new folder below the cluster-shared
folder named by ``spark.checkpoint.dir``; rerunning the stream against the same
folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.session import run_dir
from solarlens.streaming import loggers as L


def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read_table(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The streamed table at ``path``; an empty table when no batch wrote any row."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def uvi_stream_log(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate-free ten-minute UV table after streaming every landed reply."""
    base = run_dir(spark, "uvi_stream_log")
    L.log_uvi(spark, _source(root, "uvi_replies"), f"{base}/table", f"{base}/checkpoint")
    return _read_table(spark, L.UVI_TABLE_SCHEMA, f"{base}/table").select(
        "station_code", "slot_at", "date", "time", "tuvi"
    )


def airq_realtime_log(spark: SparkSession, root: str) -> DataFrame:
    """The real-time air-quality table after streaming every landed reply.

    Rejected replies go to a quarantine folder and each new station-hour is exported
    once to a CSV folder beside the table.
    """
    base = run_dir(spark, "airq_realtime_log")
    sinks = [L.csv_batch_sink(f"{base}/export_csv", L.AIRQ_EXPORT_COLUMNS)]
    L.log_airq(spark, _source(root, "airq_replies"), f"{base}/table", f"{base}/checkpoint",
               quarantine=f"{base}/quarantine", sinks=sinks)
    return _read_table(spark, L.AIRQ_TABLE_SCHEMA, f"{base}/table").drop("day")


def airq_history_log(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct reading of the longer air-quality replies after streaming all that landed.

    Rejected replies go to a quarantine folder, and new readings are exported once to a CSV folder.
    """
    base = run_dir(spark, "airq_history_log")
    sinks = [L.csv_batch_sink(f"{base}/export_csv", L.AIRQ_EXPORT_COLUMNS)]
    L.log_airq_history(spark, _source(root, "airq_replies"), f"{base}/table", f"{base}/checkpoint",
                       quarantine=f"{base}/quarantine", sinks=sinks)
    return _read_table(spark, L.AIRQ_HISTORY_SCHEMA, f"{base}/table").select(*L.AIRQ_EXPORT_COLUMNS)


def forecast_log(spark: SparkSession, root: str) -> DataFrame:
    """The weather table after streaming every landed forecast reply."""
    base = run_dir(spark, "forecast_log")
    L.log_forecasts(spark, _source(root, "forecast_replies"), f"{base}/table", f"{base}/checkpoint")
    return _read_table(spark, L.FORECAST_TABLE_SCHEMA, f"{base}/table").drop("day", "fetched_at")


def pm_log_stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated air-quality log after streaming the logged table."""
    base = run_dir(spark, "pm_log_stream_dedupe")
    L.log_pm_rows(spark, _source(root, "pm_log"), f"{base}/table", f"{base}/checkpoint")
    return _read_table(spark, L.PM_LOG_TABLE_SCHEMA, f"{base}/table").select(*L.PM_LOG_COLUMNS)


def spectra_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The light-metrics table after streaming every landed spectrometer file."""
    base = run_dir(spark, "spectra_stream_ingest")
    L.ingest_spectra_stream(spark, _source(root, "spectra_files"), f"{base}/table", f"{base}/checkpoint",
                            quarantine=f"{base}/quarantine")
    table = _read_table(spark, L.SPECTRA_TABLE_SCHEMA, f"{base}/table")
    return table.select(
        "file_id", "file_path", "valid", "error", "measured_at", "measured_date", "ccd_temp", "dc_ccd_temp",
        *[F.col(m) for m in L.METRICS],
    )
