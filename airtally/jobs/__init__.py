"""Batch jobs that write to a data lake. Each is safe to rerun after a failure."""
