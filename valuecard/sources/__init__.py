"""Readers for the raw feeds: Parquet tables with a fixed text schema, and CSV files."""
