"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A query that wraps a whole job writes to a new directory under `spark.checkpoint.dir` and returns the job's output, so
the data directory is never modified. Most queries are followed by a constant holding the equivalent DuckDB SQL; the
tests check that both give the same result.
"""
