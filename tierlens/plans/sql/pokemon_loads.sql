SELECT TRY_CAST(payload ->> 'id' AS BIGINT) AS pokemon_id, payload ->> 'name' AS pokemon_name,
       TRY_CAST(payload ->> 'base_experience' AS BIGINT) AS base_experience,
       TRY_CAST(payload ->> 'height' AS BIGINT) AS height, TRY_CAST(payload ->> 'weight' AS BIGINT) AS weight,
       TRY_CAST(payload ->> 'order' AS BIGINT) AS sort_order, payload ->> '/species/name' AS species_name,
       payload ->> 'types' AS types_json, payload ->> 'stats' AS stats_json,
       payload ->> 'abilities' AS abilities_json, payload ->> 'moves' AS moves_json,
       payload ->> '/sprites/front_default' AS sprite_url, ingested_at, source_url,
       row_number() OVER (PARTITION BY pokemon_id ORDER BY ingested_at DESC, payload DESC) AS age
FROM raw_pokemon
