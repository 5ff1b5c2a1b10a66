-- uses: scored_responses
SELECT score::INT AS score,
       (SELECT count(*) FROM scored_responses WHERE abs(phq9_total - score) <= 1e-9) AS n_responses,
       CASE WHEN score <= 4 THEN 'none' WHEN score <= 9 THEN 'mild' WHEN score <= 14 THEN 'moderate'
            WHEN score <= 19 THEN 'moderately_severe' ELSE 'severe' END AS band,
       (SELECT count(*) FROM scored_responses) AS all_responses
FROM range(28) scale(score)
