"""Readers and writers: Parquet tables, files, the message log, JDBC."""
