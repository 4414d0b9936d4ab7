"""Datasets for training and scoring."""
