-- uses: tfidf_vocabulary, word_categories
SELECT term, coalesce(category, 'other') AS category, corpus_count
FROM tfidf_vocabulary LEFT JOIN word_categories ON word = term
