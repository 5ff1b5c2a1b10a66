-- uses: screened_posts
SELECT post_id, class_label, text_length, suicide_keyword_count, has_suicide_keywords,
       sentiment_score, emotion_intensity, first_person_ratio, negative_word_ratio
FROM screened_posts
WHERE regexp_matches(text, '[^\t-\r\x{85}\p{Z}]')
