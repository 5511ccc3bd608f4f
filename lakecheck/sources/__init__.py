"""Scans and sinks: Parquet tables, CSV landing files, text folders, JDBC and the log store."""
