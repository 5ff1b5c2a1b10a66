-- uses: raw_answers
SELECT answer_time::DATE AS answer_date,
       count(*) AS n_responses,
       count(*) FILTER (received_at > answer_time + INTERVAL 24 HOUR) AS late_responses,
       avg(raw_total) AS raw_total_mean,
       avg(happiness_score) FILTER (NOT isnan(happiness_score)) AS happiness_mean
FROM raw_answers
WHERE answer_time IS NOT NULL
GROUP BY answer_date
