-- uses: raw_answers
WITH firsts AS (
    SELECT user_id, response_id, list_filter(items, lambda x: x IS NOT NULL) AS scores
    FROM raw_answers
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY response_id) = 1
)
SELECT *, len(scores)::INT AS n_scores, list_unique(scores)::INT AS n_distinct,
       list_min(scores) AS min_score, list_max(scores) AS max_score, n_distinct > 1 AS changed,
       row_number() OVER (ORDER BY response_id) <= 5 AS among_first_five
FROM firsts
QUALIFY len(scores) > 0
