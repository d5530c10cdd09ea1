WITH measured AS (
    SELECT 'type_matchups' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1",
           count(DISTINCT effectiveness) FILTER (effectiveness NOT IN (0, 0.5, 1, 2)) AS "accepted_values effectiveness"
    FROM type_matchups
    UNION ALL BY NAME
    SELECT 'movepool' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1"
    FROM movepool
    UNION ALL BY NAME
    SELECT 'usage_trends' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(usage_id|pokemon_name|tier|month)$')) AS "not_null \1"
    FROM usage_trends
    UNION ALL BY NAME
    SELECT 'teammate_pairs' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(teammate_id|pokemon_name|teammate_name|tier|month|co_occurrence_rate)$'))
               AS "not_null \1"
    FROM teammate_pairs
)
SELECT model, split_part(label, ' ', 2) AS column_name, split_part(label, ' ', 1) AS check_name, failures, model_rows
FROM measured UNPIVOT (failures FOR label IN (COLUMNS(* EXCLUDE (model, model_rows))))
