"""Reading and writing tables: stored Parquet tables, CSV export files, sinks."""
