-- How often each word and each pair of adjacent words occurs in each prepared post.
-- uses: described_posts
SELECT post_id, class_label, term, count(*)::INT AS term_count
FROM (
    SELECT post_id, class_label,
           unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM described_posts
)
GROUP BY ALL
