"""Readers and writers: Parquet tables, delimited text, JSON, code-label programs, SAS files."""
