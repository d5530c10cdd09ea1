SELECT DISTINCT ON (pokemon_name, teammate_name, tier, month)
       md5(concat_ws('-', pokemon_name, teammate_name, tier, month)) AS teammate_id, pokemon_name, teammate_name, tier,
       month, usage_rate, ingested_at
FROM raw_teammates
ORDER BY ingested_at DESC, usage_rate DESC
