-- uses: vector_entries
WITH centred AS (
    SELECT feature, value, (SELECT count(*) FROM described_posts) AS n,
           sum(value) OVER (PARTITION BY feature) / (SELECT count(*) FROM described_posts) AS feature_mean
    FROM vector_entries
), contributions AS (
    SELECT model, feature, coefficient, feature_mean,
           (sum(abs(coefficient * (value - feature_mean))) + (n - count(*)) * abs(coefficient * feature_mean)) / n
               AS contribution
    FROM centred JOIN feature_weights USING (feature)
    WHERE NOT isnan(coefficient)
    GROUP BY model, feature, coefficient, feature_mean, n
)
SELECT model, feature,
       (row_number() OVER (PARTITION BY model ORDER BY contribution DESC, feature))::INT AS feature_rank,
       coefficient, feature_mean, contribution
FROM contributions
QUALIFY feature_rank <= 15
