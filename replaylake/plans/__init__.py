"""Runnable jobs. Each takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns a DataFrame.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference for each job's output.
"""
