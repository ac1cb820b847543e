"""Predefined queries over a directory of laboratory tables. Each takes ``(spark, data_dir)``.

A query that wraps a job runs it, writing to a new directory under ``spark.checkpoint.dir``, and returns
the job's output. To set the output location or other parameters, call the job or operator directly.

The ``.sql`` files alongside the queries are reference implementations in plain DuckDB SQL; see ``reference_sql``.
"""
