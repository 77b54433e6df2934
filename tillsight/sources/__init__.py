"""Readers and writers for Parquet tables, workbooks, CSV exports, the SQL catalog and incremental tables."""
