"""Predefined queries over a directory of the standard tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Any output is
written under the session's checkpoint directory. The ``*_sql`` modules provide equivalent DuckDB
SQL queries, which the tests use as reference implementations.
"""
