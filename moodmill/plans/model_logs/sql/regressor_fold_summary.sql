-- uses: estimated_cases
WITH with_baseline AS (
    SELECT *, avg(total) OVER (
               PARTITION BY model ORDER BY fold
               RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
           ) AS baseline
    FROM estimated_cases
), folds AS (
    SELECT model, fold, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
           if(min(total) < max(total), 1 - avg(residual ** 2) / var_pop(total), NULL) AS r2,
           sqrt(avg((total - baseline) ** 2)) AS baseline_rmse
    FROM with_baseline
    GROUP BY model, fold
)
SELECT model, count(*)::INT AS n_folds, avg(mae) AS mae_mean, stddev_pop(mae) AS mae_std,
       avg(rmse) AS rmse_mean, stddev_pop(rmse) AS rmse_std, avg(r2) AS r2_mean, stddev_pop(r2) AS r2_std,
       avg(baseline_rmse) AS baseline_rmse_mean
FROM folds
GROUP BY model
