"""Readers and writers: Parquet tables, delimited text, stored results and the catalog."""
