-- uses: scored_cases
SELECT *, n_cases / nullif(sum(n_cases) OVER (PARTITION BY model, actual), 0) AS share
FROM (
    SELECT model, actual, predicted, count(post_id) AS n_cases
    FROM (
        SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
        FROM (SELECT DISTINCT model FROM scored_cases)
    )
    LEFT JOIN scored_cases USING (model, actual, predicted)
    GROUP BY ALL
)
