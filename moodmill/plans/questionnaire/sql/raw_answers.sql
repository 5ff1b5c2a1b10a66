-- Every raw response with its items as a list, NaN turned into null, and their sum.
SELECT *, list_reduce(list_transform(items, lambda x: coalesce(x, 0)), lambda a, b: a + b) AS raw_total
FROM (
    SELECT *, list_transform([phq1, phq2, phq3, phq4, phq5, phq6, phq7, phq8, phq9],
                             lambda x: if(isnan(x), NULL, x)) AS items
    FROM survey_responses
)
