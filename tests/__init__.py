"""Test suite for inkmill."""
