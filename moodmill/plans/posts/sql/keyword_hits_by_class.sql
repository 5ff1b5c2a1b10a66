-- uses: described_posts
SELECT keyword,
       coalesce(sum(hits), 0)::BIGINT AS occurrences,
       count(*) FILTER (hits > 0 AND class_label = 1) AS positive_posts,
       count(*) FILTER (hits > 0 AND class_label = 0) AS negative_posts,
       positive_posts / nullif(positive_posts + negative_posts, 0) AS positive_share,
       positive_posts / nullif(count(*) FILTER (class_label = 1), 0) AS coverage
FROM risk_keywords LEFT JOIN (keyword_matches JOIN described_posts USING (post_id)) USING (keyword)
GROUP BY keyword
