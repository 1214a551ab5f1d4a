"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and is independent of the sensor jobs, which never import this package. An operator that adds
columns preserves every row and all other columns; input columns with the same name as an output are overwritten.
"""
