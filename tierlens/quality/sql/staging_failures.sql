WITH measured AS (
    SELECT 'stage_pokemon' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(pokemon_id|pokemon_name|species_name|ingested_at|source_url)$'))
               AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(pokemon_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM stage_pokemon
    UNION ALL BY NAME
    SELECT 'stage_moves' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(move_id|move_name|move_type|damage_class|ingested_at|source_url)$'))
               AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(move_id)$'))), []) IF n > 1])
               AS "unique \1",
           count(DISTINCT damage_class) FILTER (damage_class NOT IN ('physical', 'special', 'status'))
               AS "accepted_values damage_class"
    FROM stage_moves
    UNION ALL BY NAME
    SELECT 'stage_types' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(type_id|type_name|ingested_at|source_url)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(type_id|type_name)$'))), []) IF n > 1])
               AS "unique \1"
    FROM stage_types
    UNION ALL BY NAME
    SELECT 'stage_abilities' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(ability_id|ability_name|ingested_at|source_url)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(ability_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM stage_abilities
    UNION ALL BY NAME
    SELECT 'stage_evolutions' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(chain_id|base_species|ingested_at|source_url)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(chain_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM stage_evolutions
    UNION ALL BY NAME
    SELECT 'stage_usage' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(usage_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM stage_usage
    UNION ALL BY NAME
    SELECT 'stage_teammates' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(teammate_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM stage_teammates
    UNION ALL BY NAME
    SELECT 'stage_movesets' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1",
           len([n FOR n IN coalesce(map_values(histogram(COLUMNS('^(moveset_file_id)$'))), []) IF n > 1])
               AS "unique \1"
    FROM stage_movesets
    UNION ALL BY NAME
    SELECT 'stage_sets' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1"
    FROM stage_sets
)
SELECT model, split_part(label, ' ', 2) AS column_name, split_part(label, ' ', 1) AS check_name, failures, model_rows
FROM measured UNPIVOT (failures FOR label IN (COLUMNS(* EXCLUDE (model, model_rows))))
