SELECT *
FROM (
    SELECT pokemon_id, pokemon_name, unnest(moves_json ->> '$[*].move.name') AS move_name
    FROM pokemon_loads
    WHERE age = 1 AND pokemon_id IS NOT NULL
)
WHERE move_name IS NOT NULL
