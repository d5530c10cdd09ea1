SELECT 'fct_moveset' AS mart, [pokemon_name, move_name, tier, month] AS natural_key, moveset_key AS row_key,
    pokemon_key, move_key, whole::VARCHAR AS contents
FROM fct_moveset whole
UNION ALL SELECT 'fct_usage', [pokemon_name, tier, month], usage_key, pokemon_key, NULL, whole::VARCHAR
FROM fct_usage whole
UNION ALL SELECT 'dim_pokemon', [pokemon_key], pokemon_key, pokemon_key, NULL, whole::VARCHAR FROM dim_pokemon whole
UNION ALL SELECT 'dim_moves', [move_key], move_key, NULL, move_key, whole::VARCHAR FROM dim_moves whole
UNION ALL SELECT 'dim_abilities', [ability_key], ability_key, NULL, NULL, whole::VARCHAR FROM dim_abilities whole
