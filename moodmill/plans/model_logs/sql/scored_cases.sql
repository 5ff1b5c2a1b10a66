-- Every successful score of a post with a recognised class, once.
SELECT DISTINCT post_id, model, fold, score, (class = 'suicide')::INT AS actual, (score > 0.5)::INT AS predicted
FROM post_scores JOIN posts USING (post_id)
WHERE NOT isnan(score) AND class IN ('suicide', 'non-suicide')
