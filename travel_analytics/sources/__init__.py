"""Readers and writers: raw tables, the code-list file, CSV exports, CSV and Parquet sinks."""
