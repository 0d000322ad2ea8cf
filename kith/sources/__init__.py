"""Readers and writers for typed tables, text exports, reports, scratch space and persistent tables."""
