"""Sources and sinks: feed snapshots, landed CSV text, Parquet tables and catalog tables."""
