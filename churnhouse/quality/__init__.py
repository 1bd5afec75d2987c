"""Data quality checks and spelling standardization for source data."""
