-- The responses that preparation keeps.
-- uses: screened_responses
SELECT * EXCLUDE (status) FROM screened_responses WHERE status = 'accepted'
