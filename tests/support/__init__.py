"""Synthetic networks, brute-force reference implementations and comparison helpers for tests."""
