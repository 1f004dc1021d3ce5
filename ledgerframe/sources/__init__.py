"""Sources and sinks: Parquet tables, landed XML and JSON files, JDBC, JSON and text output."""
