-- uses: item_pairs
SELECT item_a, item_b, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT 'phq' || (cell // 9 + 1) AS item_a, 'phq' || (cell % 9 + 1) AS item_b FROM range(81) t(cell))
LEFT JOIN item_pairs USING (item_a, item_b)
GROUP BY item_a, item_b
