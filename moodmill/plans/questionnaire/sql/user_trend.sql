-- uses: scored_responses
SELECT response_id, user_id, phq_day, row_number() OVER history AS response_no, phq9_total,
       avg(phq9_total) OVER history AS moving_mean
FROM scored_responses
WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY phq_day NULLS LAST, response_id ROWS 29 PRECEDING)
