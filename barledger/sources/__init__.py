"""Data sources and sinks: Parquet tables, the store, landing folders and downloads."""
