SELECT md5(concat_ws('-', pokemon_name, move_name, tier, month)) AS moveset_key, pokemon_key, move_key, tier_key,
       month_key, pokemon_name, move_name, tier, month, move_usage_pct
FROM linked_moves
