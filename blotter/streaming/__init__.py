"""Streaming jobs.

Each job takes `(spark, source)` like a batch job, processes all available data, and returns its
current result. Its checkpoints and tables are stored in its own directory under `out`, so rerunning
with the same `out` resumes with exactly-once semantics. Late data is never dropped, so there are no
watermarks, and results do not depend on arrival order or batch size.
"""
