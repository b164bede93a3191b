"""Readers and writers: Parquet tables, delimited leg files, reports and result pages."""
