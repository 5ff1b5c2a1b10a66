-- uses: screened_responses
SELECT count(*) AS input_rows,
       100 * avg((missing_count > 0)::INT) AS missing_percent,
       count(*) FILTER (status = 'too_sparse') AS dropped_sparse,
       count(*) FILTER (status = 'out_of_range') AS dropped_out_of_range,
       count(*) FILTER (status = 'accepted') AS kept_rows,
       count(*) FILTER (status = 'accepted' AND sex IS NULL) AS zeroed_rows,
       avg(phq9_total) FILTER (status = 'accepted') AS total_mean,
       stddev_samp(phq9_total) FILTER (status = 'accepted') AS total_std
FROM screened_responses
