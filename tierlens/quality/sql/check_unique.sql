SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stage_pokemon' AS model, 'pokemon_id' AS column_name, pokemon_id::VARCHAR AS value FROM stage_pokemon
    UNION ALL SELECT 'stage_moves', 'move_id', move_id::VARCHAR FROM stage_moves
    UNION ALL SELECT 'stage_types', 'type_id', type_id::VARCHAR FROM stage_types
    UNION ALL SELECT 'stage_types', 'type_name', type_name FROM stage_types
    UNION ALL SELECT 'stage_abilities', 'ability_id', ability_id::VARCHAR FROM stage_abilities
    UNION ALL SELECT 'stage_evolutions', 'chain_id', chain_id::VARCHAR FROM stage_evolutions
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
