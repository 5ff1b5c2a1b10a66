"""Read the study's tables and uploads, and publish results."""
