"""Named queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that can be
expressed in plain SQL have a matching ``*_SQL`` constant in DuckDB's dialect, which the tests use
as a naive reference implementation.

A query that stores a table or a model takes an optional ``store_path``. It defaults to the
scratch directory, which exists for the lifetime of the application.
"""
