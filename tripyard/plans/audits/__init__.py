"""Data quality checks that detect problems in files, trips and keys before they affect reports."""
