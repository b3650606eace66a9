"""The star schema: dimensions, facts, bridges, the popularity mart and their CSV exports."""
