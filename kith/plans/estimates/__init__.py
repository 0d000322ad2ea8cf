"""Sketching, sampling and filtering for queries that are too expensive to compute directly."""
