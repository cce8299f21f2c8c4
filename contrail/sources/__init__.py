"""Readers and writers: header CSV, stored Parquet tables, JDBC databases."""
