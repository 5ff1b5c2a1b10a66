-- uses: scored_responses, described_posts
SELECT dataset, n_rows, users, n_rows / nullif(users, 0) AS rows_per_user,
       coalesce(key_nulls, 0)::BIGINT AS key_nulls, coalesce(first_ids, []) AS first_ids
FROM (
    SELECT 'survey_raw' AS dataset, count(*) AS n_rows, count(DISTINCT user_id) AS users,
           sum(9 - list_count(items)) AS key_nulls, min(response_id, 3) AS first_ids
    FROM raw_answers
    UNION ALL
    SELECT 'survey_prepared', count(*), count(DISTINCT user_id), sum(9 - list_count(items)), min(response_id, 3)
    FROM scored_responses
    UNION ALL
    SELECT 'posts_raw', count(*), NULL, 2 * count(*) - count(text) - count(class), min(post_id, 3) FROM posts
    UNION ALL
    SELECT 'posts_prepared', count(*), NULL, 0, min(post_id, 3) FROM described_posts
)
