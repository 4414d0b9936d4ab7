"""Training, evaluation, persistence and quality checks for the fill rate model."""
