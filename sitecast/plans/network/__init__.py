"""Occupancy, distances and redirections."""
