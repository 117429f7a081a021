"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under the session's shared scratch space, so input tables
are never modified. The ``*_sql`` modules define equivalent DuckDB SQL queries for the tests.
"""
