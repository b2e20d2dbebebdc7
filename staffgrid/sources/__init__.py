"""Sources and sinks: typed Parquet scans and writes, JDBC and XML loaders."""
