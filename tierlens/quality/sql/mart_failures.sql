WITH measured AS (
    SELECT 'dim_pokemon' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(pokemon_.*|type_1|hp|.*attack|.*defense|speed|base_stat_total)$'))
               AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(pokemon_key|pokemon_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM dim_pokemon
    UNION ALL BY NAME
    SELECT 'dim_moves' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(move_.*|damage_class)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(move_key|move_id)$'))), []) IF n > 1])
               AS "unique \1",
           count(DISTINCT damage_class) FILTER (damage_class NOT IN ('physical', 'special', 'status'))
               AS "accepted_values damage_class"
    FROM dim_moves
    UNION ALL BY NAME
    SELECT 'dim_abilities' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(ability_.*)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(ability_key|ability_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM dim_abilities
    UNION ALL BY NAME
    SELECT 'dim_tiers' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(tier_key|tier_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM dim_tiers
    UNION ALL BY NAME
    SELECT 'dim_months' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(month_key|month_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM dim_months
    UNION ALL BY NAME
    SELECT 'fct_usage' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(usage_key|tier_key|month_key|pokemon_name|usage_pct|rank)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(usage_key)$'))), []) IF n > 1])
               AS "unique \1",
           count(tier_key) FILTER (tier_key NOT IN (SELECT tier_key FROM dim_tiers)) AS "relationships tier_key",
           count(month_key) FILTER (month_key NOT IN (SELECT month_key FROM dim_months)) AS "relationships month_key"
    FROM fct_usage
    UNION ALL BY NAME
    SELECT 'fct_moveset' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(moveset_key|tier_key|month_key|.*_name|move_usage_pct)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(moveset_key)$'))), []) IF n > 1])
               AS "unique \1",
           count(tier_key) FILTER (tier_key NOT IN (SELECT tier_key FROM dim_tiers)) AS "relationships tier_key",
           count(month_key) FILTER (month_key NOT IN (SELECT month_key FROM dim_months)) AS "relationships month_key"
    FROM fct_moveset
)
SELECT model, split_part(label, ' ', 2) AS column_name, split_part(label, ' ', 1) AS check_name, failures, model_rows
FROM measured UNPIVOT (failures FOR label IN (COLUMNS(* EXCLUDE (model, model_rows))))
