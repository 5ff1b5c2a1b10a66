-- uses: item_pairs
SELECT item_a, item_b, count(*) FILTER (x > 0 AND y > 0) AS n_both, n_both / nullif(count(x), 0) AS share
FROM (SELECT 'phq' || (cell // 9 + 1) AS item_a, 'phq' || (cell % 9 + 1) AS item_b FROM range(81) t(cell))
LEFT JOIN item_pairs USING (item_a, item_b)
GROUP BY item_a, item_b
