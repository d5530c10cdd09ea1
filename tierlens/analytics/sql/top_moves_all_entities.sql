SELECT tier, month, pokemon_name,
       row_number() OVER (PARTITION BY tier, month, pokemon_name
                          ORDER BY move_usage_pct DESC NULLS LAST, move_name) AS position,
       move_name, move_usage_pct, move_type, damage_class, power, accuracy
FROM linked_moves
QUALIFY position <= 10
