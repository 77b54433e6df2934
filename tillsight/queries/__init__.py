"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that run a job write its output
to a new directory under ``spark.checkpoint.dir``; call the job directly to choose the output path.
Each ``*_sql`` module provides the equivalent DuckDB SQL for its query module, as a reference for the tests.
"""
