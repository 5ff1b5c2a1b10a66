-- uses: post_terms
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, corpus_count, doc_count,
       ln((1 + (SELECT count(*) FROM described_posts)) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT term, sum(term_count)::BIGINT AS corpus_count, count(*) AS doc_count
    FROM post_terms
    GROUP BY term
    ORDER BY corpus_count DESC, term
    LIMIT 5000
)
