"""Operators that prepare training data for language models: extract, filter, deduplicate, pack."""
