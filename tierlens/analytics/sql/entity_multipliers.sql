WITH cells AS (SELECT attacking_type, defending_type, max(effectiveness) AS multiplier FROM type_matchups GROUP BY ALL),
attacked AS (
    SELECT pokemon_id, type_1, type_2, unnest((SELECT list_distinct(list(attacking_type)) FROM cells)) AS attacking_type
    FROM dim_pokemon
)
SELECT pokemon_id, a.attacking_type, coalesce(one.multiplier, 1) * coalesce(two.multiplier, 1) AS multiplier
FROM attacked a
LEFT JOIN cells one ON one.attacking_type = a.attacking_type AND one.defending_type = type_1
LEFT JOIN cells two ON two.attacking_type = a.attacking_type AND two.defending_type = type_2
