"""Spark jobs that ingest, model and analyse comics catalogue data."""

__version__ = "0.1.0"
