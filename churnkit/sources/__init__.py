"""Readers and writers: stored Parquet tables, raw feed lines, catalog tables, JDBC."""
