-- uses: estimated_cases
SELECT model, floor(round(estimate, 9))::BIGINT AS estimate, floor(round(total, 9))::BIGINT AS total,
       count(*) AS n_cases, avg(residual) AS residual_mean
FROM estimated_cases
GROUP BY 1, 2, 3
