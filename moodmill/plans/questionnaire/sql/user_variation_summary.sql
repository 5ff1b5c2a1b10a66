-- uses: user_first_scores
SELECT count(*) AS users, avg(n_distinct) AS mean_distinct, 100 * avg(changed::INT) AS changed_percent
FROM user_first_scores
