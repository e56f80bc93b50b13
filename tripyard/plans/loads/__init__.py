"""File ingestion and table maintenance jobs."""
