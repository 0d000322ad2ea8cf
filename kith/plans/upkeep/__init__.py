"""Maintenance jobs that sync stored links, profiles and derived tables with exports and feeds."""
