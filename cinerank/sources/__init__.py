"""Readers and writers: parquet exports, JSON lines, CSV, text archives and JDBC."""
