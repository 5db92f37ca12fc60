"""Readers and writers for input tables, bronze files, Parquet and CSV tables and the source API."""
