SELECT tier, month, pokemon_name, teammate_name, usage_rate
FROM stage_teammates
WHERE usage_rate > 0 AND pokemon_name <> teammate_name
