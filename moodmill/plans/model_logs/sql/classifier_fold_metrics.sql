-- Class counts, F1 and the exact ROC area of each logged model and fold.
-- uses: scored_cases
SELECT model, fold,
       count(*) FILTER (actual = 1) AS positives,
       count(*) FILTER (actual = 0) AS negatives,
       coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1,
       (avg(mid_rank) FILTER (actual = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model, fold ORDER BY score)
              + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2 AS mid_rank
    FROM scored_cases
)
GROUP BY model, fold
