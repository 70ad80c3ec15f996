"""Data quality checks and audits for source files, loads and stored results."""
