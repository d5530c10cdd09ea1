SELECT TRY_CAST(payload ->> 'id' AS BIGINT) AS ability_id, payload ->> 'name' AS ability_name,
       TRY_CAST(payload ->> 'is_main_series' AS BOOLEAN) AS is_main_series,
       payload ->> '/generation/name' AS generation, payload ->> '/effect_entries/0/short_effect' AS effect_short,
       payload ->> 'pokemon' AS pokemon_json, ingested_at, source_url,
       row_number() OVER (PARTITION BY ability_id ORDER BY ingested_at DESC, payload DESC) AS age
FROM raw_abilities
