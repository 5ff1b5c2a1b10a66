-- uses: screened_posts
WITH cap AS (
    SELECT floor(round(quantile_cont(text_length, 0.95), 6))::INT
    FROM screened_posts
    WHERE status IN ('kept', 'unknown_class')
)
SELECT count(*) AS input_rows,
       count(*) FILTER (status = 'null') AS dropped_null,
       count(*) FILTER (status = 'blank') AS dropped_blank,
       count(*) FILTER (status = 'unknown_class') AS dropped_unknown_class,
       count(*) FILTER (status = 'kept') AS kept_rows,
       (FROM cap) AS length_cap,
       count(*) FILTER (status = 'kept' AND text_length > (FROM cap)) AS truncated_rows,
       avg(text_length) FILTER (status = 'kept') AS length_mean,
       stddev_samp(text_length) FILTER (status = 'kept') AS length_std,
       avg(suicide_keyword_count) FILTER (status = 'kept') AS keywords_mean,
       stddev_samp(suicide_keyword_count) FILTER (status = 'kept') AS keywords_std
FROM screened_posts
