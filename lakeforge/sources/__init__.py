"""Sources and sinks: CSV ingestion into bronze and layered Parquet tables."""
