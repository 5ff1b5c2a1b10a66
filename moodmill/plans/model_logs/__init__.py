"""Reports on logged model outputs: scores, estimates, fold results and weights."""
