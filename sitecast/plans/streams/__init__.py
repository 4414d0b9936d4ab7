"""Streaming queries that run until the source table is fully processed."""
