"""Structured Streaming forms of the telemetry jobs.

Each stream keeps its progress (and any aggregation state, in RocksDB) in a
checkpoint under the shared work folder, and writes through sinks that are
idempotent per micro-batch: a replayed batch rewrites its own folder, so
stopping and restarting never loses or repeats a row.
"""
