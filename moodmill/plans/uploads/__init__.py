"""Inspect and load uploaded CSV files."""
