"""Daily per-site features and the versioned feature store."""
