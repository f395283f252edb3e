"""Readers: Parquet tables, numbered text lines of CSV files, folders of files, JDBC."""
