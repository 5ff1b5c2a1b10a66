-- uses: scored_responses
SELECT *, n_responses / sum(n_responses) OVER (PARTITION BY sex, age_decade) AS share
FROM (
    SELECT sex, floor(age / 10)::BIGINT * 10 AS age_decade, depression_severity,
           count(*) AS n_responses, count(DISTINCT user_id) AS n_users, avg(phq9_total) AS total_mean
    FROM scored_responses
    WHERE sex IS NOT NULL AND NOT isnan(age)
    GROUP BY ALL
)
