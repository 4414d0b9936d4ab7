"""Alerts, accuracy and drift."""
