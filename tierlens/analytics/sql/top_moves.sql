SELECT * EXCLUDE (tier, month, pokemon_name, position)
FROM top_moves_all_entities
WHERE (pokemon_name, tier, month) = ('Zorvanth', 'gen9ou', '2026-03')
ORDER BY position
