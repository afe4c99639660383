"""Sources and sinks: Parquet tables, JDBC tables, topic logs and topic sinks."""
