"""Updating predictions with actuals."""
