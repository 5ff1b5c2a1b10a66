-- uses: raw_answers
SELECT user_id, count(*) AS n_responses, list_sort(list(DISTINCT raw_total)) AS totals,
       len(totals)::INT AS n_distinct, n_distinct > 1 AS changed
FROM raw_answers
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) > 1
