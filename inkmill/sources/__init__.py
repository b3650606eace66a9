"""Schemas, readers and writers for raw collections, stored tables, CSV, JSON dumps and the data lake."""
