"""Data quality: declarative checks, quarantine, legacy schema migration and raw data profiling."""
