"""Load, validate and analyse taxi trip records with Spark."""

__version__ = "0.1.0"
