"""Readers and writers: landed Parquet tables, delimited exports, workbooks and report sets."""
