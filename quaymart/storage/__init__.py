"""Parquet table storage and atomic commits."""
