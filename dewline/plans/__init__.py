"""Batch jobs and reports.

Each provides a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs it on a directory of fleet
tables. The ``*_sql`` modules contain the equivalent DuckDB reference queries that the tests compare against.
"""
