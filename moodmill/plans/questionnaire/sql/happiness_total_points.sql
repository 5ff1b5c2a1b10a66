-- uses: scored_responses
SELECT *, n_responses / sum(n_responses) OVER (PARTITION BY happiness) AS share
FROM (
    SELECT floor(round(happiness_score, 9))::BIGINT AS happiness,
           floor(round(phq9_total, 9))::BIGINT AS total,
           count(*) AS n_responses
    FROM scored_responses
    WHERE NOT isnan(happiness_score)
    GROUP BY ALL
)
