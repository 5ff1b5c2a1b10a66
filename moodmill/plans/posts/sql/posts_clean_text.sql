-- uses: posts_scrub_text
WITH RECURSIVE starts AS (
    SELECT post_id, start, regexp_extract(scrubbed_text[start:], '^([a-zA-Z0-9]+|[一-龥]+| )') AS run
    FROM (
        SELECT *, unnest(range(1, length(scrubbed_text) + 1)) AS start
        FROM posts_scrub_text
        WHERE regexp_matches(scrubbed_text, '[一-龥]')
    )
), longest AS MATERIALIZED (
    SELECT post_id, start, if(ascii(run) < 128, run, coalesce(arg_max(word, length(word)), run[1])) AS token
    FROM starts LEFT JOIN segment_words ON word[1] = run[1] AND starts_with(run, word)
    GROUP BY post_id, start, run
), walk AS (
    SELECT * FROM longest WHERE start = 1
    UNION ALL
    SELECT longest.*
    FROM walk JOIN longest ON longest.post_id = walk.post_id AND longest.start = walk.start + length(walk.token)
), cut AS (
    SELECT post_id, list(token ORDER BY start) AS tokens FROM walk GROUP BY post_id
    UNION ALL
    SELECT post_id, list_filter(string_split(lower(scrubbed_text), ' '), lambda word: NOT list_contains(
               string_split('the a an and or but in on at to for with by from as is are was were be been being', ' '),
               word))
    FROM posts_scrub_text
    WHERE NOT regexp_matches(scrubbed_text, '[一-龥]')
), unified AS (
    SELECT post_id,
           [CASE WHEN word IN ('轻生', '寻短见', '自寻短见', '结束生命', '了结生命', '自我了断') THEN '自杀'
                 WHEN word IN ('情绪低落', '心情低落', '郁郁寡欢', '闷闷不乐') THEN '抑郁'
                 WHEN word IN ('depressed', 'sad', 'unhappy', 'melancholy') THEN 'depression'
                 ELSE word END
            FOR word IN tokens IF length(word) > 1] AS tokens
    FROM cut
)
SELECT post_id, coalesce(array_to_string(tokens, ' '), '') AS clean_text, len(tokens)::INT AS n_tokens
FROM unified
