-- uses: vector_entries
WITH coefficients AS (
    SELECT model, feature, coefficient FROM feature_weights WHERE NOT isnan(coefficient)
), summands AS (
    SELECT model, post_id, value * coefficient AS summand
    FROM (
        SELECT post_id, feature, value FROM vector_entries
        UNION ALL
        SELECT post_id, 'intercept', 1 FROM described_posts
    )
    JOIN coefficients USING (feature)
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT model) FROM coefficients)), post_id, 0 FROM described_posts
)
SELECT model, post_id, 1 / (1 + exp(-sum(summand))) AS score, (sum(summand) > 0)::INT AS predicted
FROM summands
GROUP BY model, post_id
