"""Functions that build row-wise column expressions from column names."""
