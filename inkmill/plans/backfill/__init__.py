"""Catalogue backfill: plan pending fetches and ingest the responses."""
