-- uses: post_terms
WITH chosen AS (
    SELECT term, ln((1 + (SELECT count(*) FROM described_posts)) / (1 + count(*))) + 1 AS idf
    FROM post_terms
    WHERE NOT contains(term, ' ')
    GROUP BY term
    ORDER BY sum(term_count) DESC, term
    LIMIT 1000
), weighted AS (
    SELECT post_id, term_index,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY post_id)) AS weight
    FROM post_terms
    JOIN (SELECT *, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index FROM chosen) USING (term)
), vectors AS (
    SELECT post_id, list(term_index ORDER BY term_index) AS indices, list(weight ORDER BY term_index) AS weights
    FROM weighted
    GROUP BY post_id
)
SELECT post_id, coalesce(indices, []) AS indices, coalesce(weights, []) AS weights
FROM described_posts LEFT JOIN vectors USING (post_id)
