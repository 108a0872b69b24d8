"""Sources and sinks: Parquet tables, insert-only targets, CSV and JSON Lines feeds, JDBC."""
