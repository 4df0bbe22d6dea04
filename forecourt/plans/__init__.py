"""Runnable jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
output also take ``out_dir``. Pass the same directory again to resume or update the output, or
omit it to use a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB SQL reference queries for the corresponding jobs, which the
tests use to verify their results.
"""
