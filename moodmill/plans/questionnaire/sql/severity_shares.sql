-- uses: scored_responses
SELECT depression_severity,
       list_position(['normal', 'mild', 'moderate', 'severe'], depression_severity)::INT AS severity_order,
       count(*) AS n_responses,
       count(*) / (SELECT count(*) FROM scored_responses) AS share,
       avg(phq9_total) AS total_mean,
       avg(core_symptoms_score) AS core_mean
FROM scored_responses
GROUP BY depression_severity
