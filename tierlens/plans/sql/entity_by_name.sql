SELECT DISTINCT ON (entity) lower(pokemon_name) AS entity, * RENAME (pokemon_name AS catalog_pokemon)
FROM dim_pokemon
ORDER BY pokemon_id
