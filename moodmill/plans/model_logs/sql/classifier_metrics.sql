-- uses: scored_cases
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
              + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
    FROM scored_cases
), metrics AS (
    SELECT model,
           count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
           count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
           count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
           count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
           (tp + tn) / count(*) AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           (avg(mid_rank) FILTER (actual = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc
    FROM ranked
    GROUP BY model
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, model) = 1 AS is_best FROM metrics
