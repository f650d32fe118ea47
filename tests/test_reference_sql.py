"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from helpers import bag, duckdb_rows, spark_rows
from solarlens.plans import archives, entries, feeds, pm_log, stations

CASES = {
    "pm_hourly_latest": (pm_log.pm_hourly_latest, pm_log.PM_HOURLY_LATEST_SQL, ["pm_log"]),
    "pm_log_high_water": (pm_log.pm_log_high_water, pm_log.PM_LOG_HIGH_WATER_SQL, ["pm_log"]),
    "pm_log_compaction": (pm_log.pm_log_compaction, pm_log.PM_LOG_COMPACTION_SQL, ["pm_log"]),
    "pm_table_export": (pm_log.pm_table_export, pm_log.PM_TABLE_EXPORT_SQL, ["pm_log"]),
    "pm_grades": (pm_log.pm_grades, pm_log.PM_GRADES_SQL, ["pm_log"]),
    "airq_daily_means": (pm_log.airq_daily_means, pm_log.AIRQ_DAILY_MEANS_SQL, ["pm_log"]),
    "rowwise_pollutant_stats": (pm_log.rowwise_pollutant_stats, pm_log.ROWWISE_POLLUTANT_STATS_SQL, ["pm_log"]),
    "pm_grade_hours_by_season": (pm_log.pm_grade_hours_by_season, pm_log.PM_GRADE_HOURS_BY_SEASON_SQL, ["pm_log"]),
    "reading_seasons": (pm_log.reading_seasons, pm_log.READING_SEASONS_SQL, ["pm_log"]),
    "clear_day_flag": (pm_log.clear_day_flag, pm_log.CLEAR_DAY_FLAG_SQL, ["pm_log"]),
    "pm_value_casts": (pm_log.pm_value_casts, pm_log.PM_VALUE_CASTS_SQL, ["pm_log"]),
    "airq_requests": (stations.airq_requests, stations.AIRQ_REQUESTS_SQL, ["stations"]),
    "uvi_requests": (stations.uvi_requests, stations.UVI_REQUESTS_SQL, ["stations"]),
    "geocode_requests": (stations.geocode_requests, stations.GEOCODE_REQUESTS_SQL, ["stations"]),
    "station_forecast_grid": (stations.station_forecast_grid, stations.STATION_FORECAST_GRID_SQL,
                              ["stations", "grid_nodes"]),
    "forecast_issue_time": (feeds.forecast_issue_time, feeds.FORECAST_ISSUE_TIME_SQL, ["forecast_replies"]),
    "file_time_kst": (entries.file_time_kst, entries.FILE_TIME_KST_SQL, ["spectra_files"]),
    "archive_file_inventory": (archives.archive_file_inventory, archives.ARCHIVE_FILE_INVENTORY_SQL,
                               ["archive_files"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    job, sql, tables = CASES[name]
    root = f"{data_dir}/{scale}"
    ours = bag(spark_rows(job(spark, root)))
    theirs = bag(duckdb_rows(root, tables, sql))
    assert ours == theirs
