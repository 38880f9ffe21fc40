"""Predefined queries over a directory of Parquet tables.

Each public query function takes ``(spark, data_dir)`` and returns a DataFrame. Each query module has a matching
``*_sql`` module with equivalent DuckDB SQL, which the tests use to compute expected results.
"""
