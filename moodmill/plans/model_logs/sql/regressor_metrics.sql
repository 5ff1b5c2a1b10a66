-- uses: estimated_cases
SELECT *, r2 IS NOT NULL AND row_number() OVER (ORDER BY r2 DESC NULLS LAST, model) = 1 AS is_best
FROM (
    SELECT model, count(*) AS n_cases, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
           if(min(total) < max(total), 1 - avg(residual ** 2) / var_pop(total), NULL) AS r2,
           CASE WHEN r2 >= 0.7 THEN 'good' WHEN r2 >= 0.4 THEN 'medium' WHEN r2 < 0.4 THEN 'weak' END AS fit_tier,
           least(min(total), min(estimate)) AS axis_min, greatest(max(total), max(estimate)) AS axis_max
    FROM estimated_cases
    GROUP BY model
)
