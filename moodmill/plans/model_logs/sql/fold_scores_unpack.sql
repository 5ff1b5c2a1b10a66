SELECT report_id, unnest(range(1, len(entries) + 1))::INT AS fold, run_id, model,
       try_cast(unnest(entries) AS DOUBLE) AS f1
FROM (SELECT *, string_split(regexp_extract(f1_scores, '^ *\[(.*)\] *$', 1), ',') AS entries FROM fold_reports)
WHERE list_bool_and(
    [regexp_full_match(entry, ' *(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|None) *') FOR entry IN entries]
)
