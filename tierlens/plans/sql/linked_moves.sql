SELECT *
FROM move_usage
LEFT JOIN entity_by_name ON entity = lower(pokemon_name)
LEFT JOIN move_by_name ON move = lower(replace(move_name, ' ', '-'))
