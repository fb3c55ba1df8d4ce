"""Readers and writers for shared storage, Parquet tables, CSV files and JSON traces."""
