SELECT m.pokemon_id, move_id, catalog_pokemon AS pokemon_name, catalog_move AS move_name, count(*) AS fact_rows,
       count(DISTINCT tier) AS tiers, max(month) AS last_month, max(move_usage_pct) AS max_usage
FROM linked_moves m
ANTI JOIN movepool p ON p.pokemon_id = m.pokemon_id AND p.move_name = catalog_move
WHERE m.pokemon_id IS NOT NULL AND move_id IS NOT NULL
GROUP BY ALL
