"""Readers: stored tables, the landing manifest and landing CSV files."""
