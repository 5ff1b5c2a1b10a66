-- Every successful estimate of a prepared response, once.
-- uses: scored_responses
SELECT DISTINCT response_id, model, fold, estimate, phq9_total AS total, phq9_total - estimate AS residual
FROM total_estimates JOIN scored_responses USING (response_id)
WHERE NOT isnan(estimate)
