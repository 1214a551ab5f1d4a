"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

Each job also has a ``(spark, data_dir)`` function that replays a folder of recorded tables and returns the job's
output. The ``*_sql`` modules contain equivalent DuckDB SQL queries that the tests use as a reference.
"""
