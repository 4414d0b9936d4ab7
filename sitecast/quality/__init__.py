"""Data quality checks and profiles of the tables as stored, with no deduplication or string normalisation."""
