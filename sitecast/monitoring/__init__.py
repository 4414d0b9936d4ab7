"""Read-only reports on ingestion, forecasts and their outcomes."""
