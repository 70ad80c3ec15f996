"""Batch jobs that write to storage: landing, loading, table maintenance and publishing."""
