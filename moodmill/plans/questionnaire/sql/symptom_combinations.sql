-- uses: scored_responses
SELECT *, (row_number() OVER (ORDER BY n_responses DESC, pattern))::INT AS pattern_rank
FROM (
    SELECT coalesce(array_to_string(['phq' || i FOR i IN range(1, 10) IF items[i] > 0], '+'), '') AS pattern,
           symptom_count,
           count(*) AS n_responses,
           count(DISTINCT user_id) AS n_users,
           count(*) / (SELECT count(*) FROM scored_responses) AS share,
           avg(phq9_total) AS total_mean
    FROM scored_responses
    GROUP BY pattern, symptom_count
)
