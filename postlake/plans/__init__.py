"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new directory under ``spark.checkpoint.dir``, then read back and return the output.
Queries expressible in plain SQL have a DuckDB reference query alongside them, and tests compare the two results.
"""
