-- The posts that preparation keeps, with their lower-cased words.
-- uses: screened_posts
SELECT *, list_filter(string_split(lower(clean_text), ' '), lambda word: word != '') AS words
FROM screened_posts
WHERE status = 'kept'
