"""Whole jobs composed from the operators, with their writers."""
