"""Writers: clean and country-partitioned Parquet, JSON-lines folders, partition compaction."""
