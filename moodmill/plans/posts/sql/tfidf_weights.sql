-- uses: tfidf_vocabulary
SELECT post_id, term, term_count,
       term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY post_id)) AS weight
FROM post_terms JOIN tfidf_vocabulary USING (term)
