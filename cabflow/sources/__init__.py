"""Readers: Parquet tables, landed CSV text, JSON replies and JDBC."""
