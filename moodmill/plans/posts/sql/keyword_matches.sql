-- The number of matches of every keyword in every post.
-- uses: posts_clean_text, risk_keywords
SELECT post_id, keyword, len(string_split(clean_text, keyword)) - 1 AS hits
FROM (SELECT *, unnest((SELECT list(keyword) FROM risk_keywords)) AS keyword FROM posts_clean_text)
