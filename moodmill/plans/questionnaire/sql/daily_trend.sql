-- uses: scored_responses
SELECT *, avg(total_mean) OVER (ORDER BY phq_day ROWS 29 PRECEDING) AS moving_mean
FROM (
    SELECT phq_day, count(*) AS n_responses, avg(phq9_total) AS total_mean
    FROM scored_responses
    WHERE phq_day IS NOT NULL
    GROUP BY phq_day
)
