"""Forecast and monitor the daily fill rate of parcel pick-up sites with Apache Spark."""

__version__ = "0.1.0"
