-- uses: described_posts
SELECT post_id, class_label,
       coalesce((text_length - avg(text_length) OVER ())
                / nullif(stddev_pop(text_length) OVER (), 0), 0) AS text_length_scaled,
       coalesce((suicide_keyword_count - avg(suicide_keyword_count) OVER ())
                / nullif(stddev_pop(suicide_keyword_count) OVER (), 0), 0) AS suicide_keyword_count_scaled,
       coalesce((sentiment_score - avg(sentiment_score) OVER ())
                / nullif(stddev_pop(sentiment_score) OVER (), 0), 0) AS sentiment_score_scaled,
       coalesce((emotion_intensity - avg(emotion_intensity) OVER ())
                / nullif(stddev_pop(emotion_intensity) OVER (), 0), 0) AS emotion_intensity_scaled,
       coalesce((first_person_ratio - avg(first_person_ratio) OVER ())
                / nullif(stddev_pop(first_person_ratio) OVER (), 0), 0) AS first_person_ratio_scaled,
       coalesce((negative_word_ratio - avg(negative_word_ratio) OVER ())
                / nullif(stddev_pop(negative_word_ratio) OVER (), 0), 0) AS negative_word_ratio_scaled
FROM described_posts
