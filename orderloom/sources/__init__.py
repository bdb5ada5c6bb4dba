"""Data sources: Parquet tables, uploaded CSV snapshots, and their underlying file systems."""
