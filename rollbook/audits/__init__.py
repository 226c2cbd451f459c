"""Read-only data quality checks for inconsistencies within and across tables."""
