"""Readers for text files, Parquet files and catalog tables."""
