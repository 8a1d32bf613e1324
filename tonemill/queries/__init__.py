"""Predefined queries over a data directory (see ``sources.tables``). Each takes ``(spark, data_dir)``.

Queries that write output, including streaming queries, write to a new folder under ``spark.checkpoint.dir``
and return the data read back from it. Each ``*_sql`` module holds the equivalent DuckDB queries used by the tests.
"""
