SELECT 'stage_teammates' AS model, [pokemon_name, teammate_name, tier, month] AS natural_key, teammate_id AS row_key,
    usage_rate AS measure, whole::VARCHAR AS contents
FROM stage_teammates whole
UNION ALL SELECT 'fct_usage', [pokemon_name, tier, month], usage_key, usage_pct, whole::VARCHAR FROM fct_usage whole
UNION ALL SELECT 'fct_moveset', [pokemon_name, move_name, tier, month], moveset_key, move_usage_pct, whole::VARCHAR
FROM fct_moveset whole
UNION ALL SELECT 'dim_tiers', [tier_id], tier_key, NULL, whole::VARCHAR FROM dim_tiers whole
UNION ALL SELECT 'dim_months', [month_id], month_key, NULL, whole::VARCHAR FROM dim_months whole
