"""Readers and writers: CSV and Parquet exports, stored tables, databases and JSON records."""
