"""Jobs and reports on the labelled posts."""
