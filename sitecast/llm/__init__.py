"""Operators that prepare training data for language models. Nothing else in sitecast depends on them."""
