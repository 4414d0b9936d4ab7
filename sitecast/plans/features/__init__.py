"""Feature views and the feature store."""
