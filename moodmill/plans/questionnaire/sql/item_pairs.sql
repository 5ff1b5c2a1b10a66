-- Every ordered pair of items within each prepared response.
-- uses: scored_responses
WITH answers AS (
    SELECT response_id, 'phq' || unnest(range(1, 10)) AS item, unnest(items) AS answer
    FROM scored_responses
)
SELECT a.item AS item_a, b.item AS item_b, a.answer AS x, b.answer AS y
FROM answers a JOIN answers b USING (response_id)
