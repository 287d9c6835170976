"""Batch jobs, grouped by subject area.

Each job provides a DataFrame transformation and a `(spark, data_dir)` query that runs it on a directory of tables.
"""
