"""Readers and writers for published files, the raw zone, stored tables and saved reports."""
