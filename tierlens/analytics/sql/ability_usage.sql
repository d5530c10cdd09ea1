WITH used AS (
    SELECT tier, month, e.key AS pokemon_name, a.key AS ability_name, TRY_CAST(a.value AS DOUBLE) AS weight
    FROM stage_movesets, json_each(payload, '$.data') e, json_each(e.value, '$.Abilities') a
    WHERE a.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND weight > 0
),
known AS (
    SELECT regexp_replace(strip_accents(lower(ability_name)), '[^a-z0-9]', '', 'g') AS folded,
           arg_min(ability_key, ability_id) AS ability_key
    FROM dim_abilities
    GROUP BY folded
)
SELECT tier, month, pokemon_name, ability_name, ability_key, weight,
       weight / sum(weight) OVER (PARTITION BY tier, month, pokemon_name) AS share
FROM used
LEFT JOIN known ON nullif(folded, '') = regexp_replace(strip_accents(lower(ability_name)), '[^a-z0-9]', '', 'g')
