"""Readers and writers for Parquet tables, CSV history files and JSON quote responses."""
