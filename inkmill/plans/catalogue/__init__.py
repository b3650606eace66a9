"""Catalogue loading and search, and the reading library built from the catalogue."""
