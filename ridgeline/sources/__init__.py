"""Readers and writers: Parquet tables, text lines and sinks, delimited text, catalog tables and JDBC."""
