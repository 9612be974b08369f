"""Predefined queries. Each takes a SparkSession and a warehouse directory and returns a DataFrame.

The warehouse directory is never modified. Queries that wrap a write job run it against new or
copied tables in the shared scratch workspace, so they are safe to use as dry runs.

The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
