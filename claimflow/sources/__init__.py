"""Readers and writers: Parquet tables, CSV files, delivered landing lines and JDBC."""
