-- uses: scored_responses, described_posts
WITH classes AS (
    SELECT count(*) FILTER (class_label = 0) AS n0, count(*) FILTER (class_label = 1) AS n1
    FROM described_posts
), versions AS (
    SELECT 'posts' AS dataset, n0, n1 FROM classes
    UNION ALL
    SELECT 'posts_balanced', n0, if(n1 > 0, greatest(n0, n1), 0) FROM classes
)
SELECT 'survey' AS dataset,
       unnest(['rows', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS statistic,
       unnest([count(*), avg(t), stddev_samp(t), min(t), quantile_cont(t, 0.25), quantile_cont(t, 0.5),
               quantile_cont(t, 0.75), max(t)]) AS value
FROM (SELECT phq9_total AS t FROM scored_responses)
UNION ALL
SELECT dataset,
       unnest(['rows', 'label_0', 'label_1', 'share_0', 'share_1']),
       unnest([n0 + n1, n0, n1, n0 / nullif(n0 + n1, 0), n1 / nullif(n0 + n1, 0)])
FROM versions
