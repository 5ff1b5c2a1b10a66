-- uses: raw_answers
SELECT user_id, count(*) AS n_responses, arg_min(response_id, age_rank) AS latest_response_id,
       arg_min(raw_total, age_rank) AS latest_total, avg(raw_total) FILTER (age_rank <= 30) AS recent_mean,
       min(raw_total) AS min_total, max(raw_total) AS max_total, min_total != max_total AS changed
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY answer_time DESC NULLS LAST, response_id DESC) AS age_rank
    FROM raw_answers
    WHERE user_id IS NOT NULL
)
GROUP BY user_id
