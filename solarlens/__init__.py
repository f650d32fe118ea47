"""solarlens: natural-light and environmental measurement jobs on Apache Spark.

The package turns spectrometer files into UV and visible-light metrics, normalises
air-quality, weather, UV-index and sun-position feeds and archives into typed station
time series, and keeps those tables current with batch and Structured Streaming jobs.

Sub-packages:

* ``functions`` - ``Column -> Column`` helpers: time keys, casts, grades, action curves.
* ``sources``   - readers that turn landed files, replies and pages into typed rows.
* ``operators`` - ``DataFrame -> DataFrame`` transforms: band integrals, entry views,
  station joins, request tables, deduplication.
* ``sinks``     - Parquet, SQL, CSV and JSON writers, cell-store upserts and compaction.
* ``streaming`` - restartable Structured Streaming loggers over landed payloads.
* ``plans``     - whole jobs over a folder of input tables, one function per job.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
