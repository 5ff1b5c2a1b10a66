-- Every listed position of every post's feature vector, with its name and value.
-- uses: posts_scaled_features, tfidf_weights
SELECT post_id, unnest(range(6))::INT AS position,
       unnest(['text_length_scaled', 'suicide_keyword_count_scaled', 'sentiment_score_scaled',
               'emotion_intensity_scaled', 'first_person_ratio_scaled', 'negative_word_ratio_scaled']) AS feature,
       unnest([text_length_scaled, suicide_keyword_count_scaled, sentiment_score_scaled,
               emotion_intensity_scaled, first_person_ratio_scaled, negative_word_ratio_scaled]) AS value
FROM posts_scaled_features
UNION ALL
SELECT post_id, 6 + term_index, 'tfidf_' || term, weight
FROM tfidf_weights JOIN tfidf_vocabulary USING (term)
