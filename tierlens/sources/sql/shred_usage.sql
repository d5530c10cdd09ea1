SELECT TIMESTAMPTZ '2026-05-07 06:00:00+00' AS ingested_at, tier, month, pokemon_name, usage_pct, rank, raw_count
FROM landed_entries
WHERE is_last
