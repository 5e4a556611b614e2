"""Data quality checks on deliveries, lookups and histories: dropped rows, fan-out, missing data and duplicate loads."""
