WITH plain AS (
    SELECT post_id, regexp_replace(coalesce(text, ''), '[^a-zA-Z0-9\t-\r\x{85}\p{Z}一-龥]', '', 'g') AS text
    FROM posts
), spaced AS (
    SELECT post_id, trim(regexp_replace(text, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS text FROM plain
), unlinked AS (
    SELECT post_id, string_split(regexp_replace(text, '(http|www)[^ ]+', '', 'g'), '') AS letters
    FROM spaced
)
SELECT post_id,
       array_to_string(
           list_filter(letters, lambda c, i: NOT (
               i > 1 AND c = letters[i - 1]
               AND (c IS NOT DISTINCT FROM letters[i - 2] OR c IS NOT DISTINCT FROM letters[i + 1])
           )), '') AS scrubbed_text
FROM unlinked
