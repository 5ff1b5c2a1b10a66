-- uses: classifier_fold_metrics
SELECT model, count(*)::INT AS n_folds,
       avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std, printf('%.4f ± %.4f', f1_mean, f1_std) AS f1_mean_std,
       avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std, printf('%.4f ± %.4f', auc_mean, auc_std) AS auc_mean_std
FROM classifier_fold_metrics
GROUP BY model
