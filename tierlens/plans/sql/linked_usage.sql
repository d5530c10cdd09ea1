SELECT * FROM stage_usage LEFT JOIN entity_by_name ON entity = lower(pokemon_name)
