"""Readers and writers: Parquet tables, CSV files, source packages, the store and databases."""
