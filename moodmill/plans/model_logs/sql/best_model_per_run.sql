-- uses: fold_scores_unpack
WITH leaders AS (
    SELECT run_id, report_id, model, count(*)::INT AS n_folds, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std
    FROM fold_scores_unpack
    WHERE model != 'baseline' AND f1 IS NOT NULL
    GROUP BY run_id, report_id, model
    QUALIFY avg(f1) >= max(avg(f1)) OVER (PARTITION BY run_id) - 1e-9
)
SELECT * FROM leaders QUALIFY report_id = min(report_id) OVER (PARTITION BY run_id)
