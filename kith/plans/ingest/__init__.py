"""Ingestion and validation of the text exports."""
