"""Writers for catalog tables, relational databases and CSV files."""
