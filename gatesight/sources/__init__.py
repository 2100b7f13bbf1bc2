"""Readers and writers for CSV feeds, Parquet tables and shared scratch space."""
