"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also take an output
directory, which defaults to a new one in the shared workspace. The ``*_sql`` modules compute the same results in
DuckDB SQL, as independent reference implementations for the tests.
"""
