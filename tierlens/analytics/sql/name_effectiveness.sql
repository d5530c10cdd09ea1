SELECT member, defending_type, effectiveness
FROM (SELECT lower(pokemon_name) AS member, unnest([type_1, type_2]) AS attacking_type FROM dim_pokemon)
JOIN type_matchups USING (attacking_type)
