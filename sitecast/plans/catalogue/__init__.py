"""Artifact versions and lineage."""
