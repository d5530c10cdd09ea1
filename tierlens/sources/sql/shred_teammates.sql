SELECT TIMESTAMPTZ '2026-05-07 06:00:00+00' AS ingested_at, tier, month, pokemon_name, teammate_name, usage_rate
FROM landed_edges
WHERE is_last
