SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
       (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value))::INT AS value_rank
FROM (
    SELECT column_name, value, count(*) AS n_rows
    FROM (
        SELECT 'sex' AS column_name, sex AS value FROM survey_responses
        UNION ALL SELECT 'period_name', period_name FROM survey_responses
        UNION ALL SELECT 'class', class FROM posts
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
)
