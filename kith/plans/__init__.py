"""Batch jobs, organized into one package per domain.

In each package, ``queries`` exposes the jobs as functions of ``(spark, data_dir)``, ``sql`` holds
the DuckDB reference queries used by the tests, and the other modules implement the transformations.
"""
