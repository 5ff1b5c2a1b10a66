-- Every response with filled items, scores and its status.
-- uses: survey_group_mean_fill
SELECT *,
       CASE WHEN missing_count >= 3 THEN 'too_sparse'
            WHEN list_max(items) > 3 THEN 'out_of_range'
            ELSE 'accepted' END AS status,
       list_reduce(items, lambda a, b: a + b) AS phq9_total,
       items[1] + items[2] + items[9] AS core_symptoms_score,
       len(list_filter(items, lambda x: x > 0))::INT AS symptom_count,
       CASE WHEN phq9_total < 5 THEN 'normal'
            WHEN phq9_total < 10 THEN 'mild'
            WHEN phq9_total < 15 THEN 'moderate'
            ELSE 'severe' END AS depression_severity
FROM (
    SELECT raw.* EXCLUDE (phq1, phq2, phq3, phq4, phq5, phq6, phq7, phq8, phq9),
           f.filled_items AS missing_count,
           list_transform([f.phq1, f.phq2, f.phq3, f.phq4, f.phq5, f.phq6, f.phq7, f.phq8, f.phq9],
                          lambda x: if(raw.sex IS NULL, 0, x)) AS items
    FROM survey_responses raw JOIN survey_group_mean_fill f USING (response_id)
)
