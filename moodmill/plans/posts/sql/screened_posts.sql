-- Every post with its statistics and its status.
-- uses: posts_clean_text, posts_keyword_counts, posts_lexicon_scores
SELECT *,
       length(clean_text)::INT AS text_length,
       CASE class WHEN 'suicide' THEN 1 WHEN 'non-suicide' THEN 0 END AS class_label,
       CASE WHEN text IS NULL OR class IS NULL THEN 'null'
            WHEN regexp_full_match(text, '[\t-\r\x{85}\p{Z}]*') THEN 'blank'
            WHEN class_label IS NULL THEN 'unknown_class'
            ELSE 'kept' END AS status
FROM posts
JOIN posts_clean_text USING (post_id)
JOIN posts_keyword_counts USING (post_id)
JOIN posts_lexicon_scores USING (post_id)
