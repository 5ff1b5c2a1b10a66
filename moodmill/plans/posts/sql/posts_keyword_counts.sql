-- uses: keyword_matches
SELECT post_id, sum(hits)::INT AS suicide_keyword_count, sum(hits) > 0 AS has_suicide_keywords
FROM keyword_matches
GROUP BY post_id
