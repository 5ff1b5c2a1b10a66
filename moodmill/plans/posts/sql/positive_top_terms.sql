-- uses: described_posts
SELECT term, (row_number() OVER (ORDER BY occurrences DESC, term))::INT AS term_rank,
       occurrences, n_posts, occurrences / max(occurrences) OVER () AS weight
FROM (
    SELECT term, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts
    FROM (SELECT post_id, unnest(words) AS term FROM described_posts WHERE class_label = 1)
    GROUP BY term
)
QUALIFY term_rank <= 200
