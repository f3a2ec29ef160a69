"""Readers and writers: declared-schema Parquet tables, delimited and sectioned text, model folders."""
