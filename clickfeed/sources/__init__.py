"""Readers and writers: delimited text, JSON records, parquet tables and topic sinks."""
