"""Data profiling across both sources, before and after preparation."""
