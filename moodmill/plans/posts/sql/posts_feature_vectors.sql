-- uses: vector_entries
SELECT post_id, class_label, (SELECT 6 + count(*) FROM tfidf_vocabulary)::INT AS dimensions,
       list(position ORDER BY position) AS indices, list(value ORDER BY position) AS weights
FROM described_posts JOIN vector_entries USING (post_id)
GROUP BY post_id, class_label
