"""Getting trace data in and results out: typed scans of the raw CSV shards,
manifest-driven reads, line parsing, Parquet tables, day-partitioned
conversion, exactly-once shard ingest and CSV result files."""
