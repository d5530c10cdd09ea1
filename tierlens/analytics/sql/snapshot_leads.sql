SELECT DISTINCT ON (tier, month) tier, month, pokemon_name, usage_pct FROM stage_usage ORDER BY rank, pokemon_name
