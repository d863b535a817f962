"""Readers and writers: Parquet tables, delimited text, key/value text and catalog tables."""
