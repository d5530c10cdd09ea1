SELECT TRY_CAST(payload ->> 'id' AS BIGINT) AS move_id, payload ->> 'name' AS move_name,
       payload ->> '/type/name' AS move_type, payload ->> '/damage_class/name' AS damage_class,
       TRY_CAST(payload ->> 'power' AS BIGINT) AS power, TRY_CAST(payload ->> 'accuracy' AS BIGINT) AS accuracy,
       TRY_CAST(payload ->> 'pp' AS BIGINT) AS pp, TRY_CAST(payload ->> 'priority' AS BIGINT) AS priority,
       payload ->> '/target/name' AS target, payload ->> '/effect_entries/0/short_effect' AS effect_short,
       ingested_at, source_url, row_number() OVER (PARTITION BY move_id ORDER BY ingested_at DESC, payload DESC) AS age
FROM raw_moves
