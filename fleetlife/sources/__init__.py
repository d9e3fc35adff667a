"""Sources and sinks: text files, Parquet tables with explicit schemas, and upsert tables."""
