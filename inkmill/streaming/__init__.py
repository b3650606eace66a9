"""Structured Streaming jobs that incrementally update stored tables as documents and log entries arrive."""
