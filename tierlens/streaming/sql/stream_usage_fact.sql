SELECT usage_id AS usage_key, pokemon_key, pokemon_name, tier, month, usage_pct, rank, raw_count, ingested_at
FROM linked_usage
