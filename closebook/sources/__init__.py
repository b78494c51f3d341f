"""Readers and writers for Parquet inputs, raw responses, delimited files and SQL databases."""
