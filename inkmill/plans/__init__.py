"""Batch jobs, grouped by business domain."""
