SELECT md5(ability_id::VARCHAR) AS ability_key, * EXCLUDE (pokemon_json, ingested_at, source_url, age)
FROM ability_loads
WHERE age = 1 AND ability_id IS NOT NULL
