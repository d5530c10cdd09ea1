SELECT md5(pokemon_id::VARCHAR) AS pokemon_key, pokemon_id, pokemon_name, species_name, type_1, type_2, hp, attack,
       defense, sp_attack, sp_defense, speed, base_experience, height, weight, sort_order, sprite_url,
       hp + attack + defense + sp_attack + sp_defense + speed AS base_stat_total
FROM pokemon_profiles
WHERE age = 1
