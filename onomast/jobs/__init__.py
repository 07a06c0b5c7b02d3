"""Batch jobs that write to the warehouse: ingestion, loading, auditing and publishing."""
