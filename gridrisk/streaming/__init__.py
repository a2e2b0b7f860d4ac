"""Structured Streaming jobs that update tables and alerts as files arrive.

These jobs must accept arbitrarily late data, and the input may be heavily skewed toward a single
station or zone. Spark's state store would grow without bound and route the hot key through one
task. State is therefore kept in Parquet tables versioned by micro-batch ID: each batch is reduced
before the shuffle, replaying a batch is idempotent, and the cluster can be resized between
restarts.
"""
