"""Readers: parquet tables, text trees, JDBC databases and catalog tables."""
