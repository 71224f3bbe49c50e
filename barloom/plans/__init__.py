"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables or models use a new directory under ``spark.checkpoint.dir``. To choose the output
path, call the underlying job or operator directly. The ``sql`` directory holds DuckDB reference implementations
of most queries, which the tests use to verify the results.
"""
