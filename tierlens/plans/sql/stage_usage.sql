SELECT DISTINCT ON (pokemon_name, tier, month)
       md5(concat_ws('-', pokemon_name, tier, month)) AS usage_id, pokemon_name, tier, month, usage_pct, rank,
       raw_count, ingested_at
FROM raw_usage
ORDER BY ingested_at DESC, usage_pct DESC, rank DESC, raw_count DESC
