-- uses: scored_responses
SELECT sex,
       CASE sex WHEN 'female' THEN '女性' WHEN 'male' THEN '男性' WHEN 'transgender' THEN '跨性别'
                ELSE sex END AS label,
       count(*) AS n_responses,
       avg(phq9_total) AS total_mean
FROM scored_responses
WHERE sex IS NOT NULL
GROUP BY sex
