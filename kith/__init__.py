"""Friendship-graph analytics and training-data preparation on PySpark."""

__version__ = "0.2.0"
