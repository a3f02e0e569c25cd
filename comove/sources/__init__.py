"""Readers and writers for Parquet tables, CSV files, JDBC and the stores that persist state between job runs."""
