"""Table definitions, and readers and writers for Parquet and CSV."""
