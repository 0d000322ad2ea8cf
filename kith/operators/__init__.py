"""Reusable DataFrame transformations that are robust to key skew."""
