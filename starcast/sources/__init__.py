"""Schemas, readers and writers for Parquet tables, JSON lines and CSV."""
