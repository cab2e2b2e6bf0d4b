"""Writers for published tables: Parquet, CSV with original headers, JSON lines."""
