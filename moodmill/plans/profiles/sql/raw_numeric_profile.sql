-- uses: raw_answers
WITH measured AS (
    SELECT unnest(['raw_total', 'happiness_score', 'age', 'phq_day']) AS measure,
           unnest([raw_total, happiness_score, age, phq_day]) AS value
    FROM raw_answers
    UNION ALL
    SELECT 'text_length', length(text) FROM posts
)
SELECT measure, count(value) AS n_values, count(DISTINCT value) AS n_distinct, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT unnest(['raw_total', 'happiness_score', 'age', 'phq_day', 'text_length']) AS measure)
LEFT JOIN (FROM measured WHERE NOT isnan(value)) USING (measure)
GROUP BY measure
