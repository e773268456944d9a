"""Readers and writers for Parquet tables, page folders and CSV files."""
