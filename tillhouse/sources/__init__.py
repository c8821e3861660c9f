"""Readers and writers: Parquet tables, CSV directories, clustered layouts and journals."""
