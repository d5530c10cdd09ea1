WITH kept AS (SELECT * FROM type_loads WHERE age = 1 AND type_id <= 18),
lists AS (
    SELECT type_id, unnest([double_damage_to, half_damage_to, no_damage_to]) AS list,
           unnest([2, 0.5, 0]::DOUBLE[]) AS multiplier
    FROM kept
)
SELECT type_name AS attacking_type, defending_type, coalesce(multiplier, 1) AS effectiveness
FROM (SELECT type_id, type_name, unnest((SELECT list(type_name) FROM kept)) AS defending_type FROM kept)
LEFT JOIN (SELECT type_id, unnest(list ->> '$[*].name') AS defending_type, multiplier FROM lists)
    USING (type_id, defending_type)
