-- uses: raw_answers
SELECT response_id, sex,
       coalesce(items[1], avg(items[1]) OVER same_sex, 0) AS phq1,
       coalesce(items[2], avg(items[2]) OVER same_sex, 0) AS phq2,
       coalesce(items[3], avg(items[3]) OVER same_sex, 0) AS phq3,
       coalesce(items[4], avg(items[4]) OVER same_sex, 0) AS phq4,
       coalesce(items[5], avg(items[5]) OVER same_sex, 0) AS phq5,
       coalesce(items[6], avg(items[6]) OVER same_sex, 0) AS phq6,
       coalesce(items[7], avg(items[7]) OVER same_sex, 0) AS phq7,
       coalesce(items[8], avg(items[8]) OVER same_sex, 0) AS phq8,
       coalesce(items[9], avg(items[9]) OVER same_sex, 0) AS phq9,
       (9 - list_count(items))::INT AS filled_items
FROM raw_answers
WINDOW same_sex AS (PARTITION BY sex)
