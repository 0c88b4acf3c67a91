"""Sources and sinks: Parquet tables, the bronze/silver lake, JDBC and the REST feed."""
