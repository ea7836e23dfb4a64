"""Readers and writers: Parquet tables, JSON collections and the catalogue export."""
