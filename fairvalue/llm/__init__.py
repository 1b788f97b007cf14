"""Operators that clean, deduplicate, search and pack text for model training."""
