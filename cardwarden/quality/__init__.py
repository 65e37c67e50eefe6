"""Read-only data quality checks on feeds and stored tables: validation and reconciliation."""
