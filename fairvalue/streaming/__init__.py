"""Structured Streaming upkeep of keyed tables."""
