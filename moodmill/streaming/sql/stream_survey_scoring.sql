-- uses: scored_responses
SELECT response_id, status, screened.missing_count, kept.phq9_total, kept.core_symptoms_score,
       kept.symptom_count, kept.depression_severity
FROM screened_responses screened LEFT JOIN scored_responses kept USING (response_id)
