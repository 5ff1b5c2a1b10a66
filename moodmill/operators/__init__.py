"""Reusable DataFrame operators, parameterized by column name and free of study-specific logic."""
