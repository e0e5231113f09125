"""Export a data platform's system tables to a Parquet lake, and analyse costs with Spark."""

__version__ = "0.1.0"
