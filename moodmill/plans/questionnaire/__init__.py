"""Jobs and reports for the questionnaire responses."""
