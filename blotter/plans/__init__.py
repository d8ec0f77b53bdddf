"""Batch jobs. Each takes `(spark, source)` and keyword options, and returns a DataFrame."""
