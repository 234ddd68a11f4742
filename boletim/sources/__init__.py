"""Readers and writers for CSV directories, raw files and archives, Parquet tables, exports and the warehouse."""
