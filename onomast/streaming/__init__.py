"""Structured Streaming jobs that update the warehouse incrementally with exactly-once semantics."""
