"""Readers and writers: raw CSV files, landed files, Parquet tables, scratch space."""
