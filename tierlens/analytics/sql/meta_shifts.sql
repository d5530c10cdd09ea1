SELECT pokemon_name, * EXCLUDE (pokemon_name, position)
FROM meta_shifts_all_tiers
WHERE tier = 'gen9ou'
ORDER BY position
