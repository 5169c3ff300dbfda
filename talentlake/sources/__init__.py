"""Sources and sinks: the given tables, landing CSV and Parquet layers."""
