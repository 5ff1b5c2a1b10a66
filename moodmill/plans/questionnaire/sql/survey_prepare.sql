-- uses: scored_responses
SELECT *,
       if(min(phq1) OVER () = max(phq1) OVER (), 0,
          (phq1 - avg(phq1) OVER ()) / stddev_pop(phq1) OVER ()) AS phq1_scaled,
       if(min(phq2) OVER () = max(phq2) OVER (), 0,
          (phq2 - avg(phq2) OVER ()) / stddev_pop(phq2) OVER ()) AS phq2_scaled,
       if(min(phq3) OVER () = max(phq3) OVER (), 0,
          (phq3 - avg(phq3) OVER ()) / stddev_pop(phq3) OVER ()) AS phq3_scaled,
       if(min(phq4) OVER () = max(phq4) OVER (), 0,
          (phq4 - avg(phq4) OVER ()) / stddev_pop(phq4) OVER ()) AS phq4_scaled,
       if(min(phq5) OVER () = max(phq5) OVER (), 0,
          (phq5 - avg(phq5) OVER ()) / stddev_pop(phq5) OVER ()) AS phq5_scaled,
       if(min(phq6) OVER () = max(phq6) OVER (), 0,
          (phq6 - avg(phq6) OVER ()) / stddev_pop(phq6) OVER ()) AS phq6_scaled,
       if(min(phq7) OVER () = max(phq7) OVER (), 0,
          (phq7 - avg(phq7) OVER ()) / stddev_pop(phq7) OVER ()) AS phq7_scaled,
       if(min(phq8) OVER () = max(phq8) OVER (), 0,
          (phq8 - avg(phq8) OVER ()) / stddev_pop(phq8) OVER ()) AS phq8_scaled,
       if(min(phq9) OVER () = max(phq9) OVER (), 0,
          (phq9 - avg(phq9) OVER ()) / stddev_pop(phq9) OVER ()) AS phq9_scaled,
       if(min(phq9_total) OVER () = max(phq9_total) OVER (), 0,
          (phq9_total - avg(phq9_total) OVER ()) / stddev_pop(phq9_total) OVER ()) AS phq9_total_scaled,
       if(min(core_symptoms_score) OVER () = max(core_symptoms_score) OVER (), 0,
          (core_symptoms_score - avg(core_symptoms_score) OVER ()) / stddev_pop(core_symptoms_score) OVER ()) AS core_symptoms_score_scaled
FROM (
    SELECT response_id, user_id,
           items[1] AS phq1, items[2] AS phq2, items[3] AS phq3, items[4] AS phq4, items[5] AS phq5,
           items[6] AS phq6, items[7] AS phq7, items[8] AS phq8, items[9] AS phq9,
           age, sex, COLUMNS('^q[0-9]+$'), happiness_score, answer_time, period_name, start_time,
           phq_day, received_at, missing_count, missing_count > 0 AS missing_flag,
           phq9_total, core_symptoms_score, symptom_count, depression_severity
    FROM scored_responses
)
