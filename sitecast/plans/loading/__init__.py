"""Data loading, daily close and exports."""
