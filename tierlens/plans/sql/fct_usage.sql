SELECT usage_id AS usage_key, pokemon_key, md5(tier) AS tier_key, md5(month) AS month_key, pokemon_name, tier, month,
       usage_pct, rank, raw_count
FROM linked_usage
