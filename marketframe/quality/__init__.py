"""Data quality checks and audits for stored tables and source data."""
