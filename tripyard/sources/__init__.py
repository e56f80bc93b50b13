"""Readers for Parquet datasets, literal tables and landed CSV files."""
