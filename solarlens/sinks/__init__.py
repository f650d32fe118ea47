"""Writers and table maintenance: Parquet, SQL, CSV, JSON, cell store and compaction."""
