SELECT TIMESTAMPTZ '2026-05-07 06:00:00+00' AS ingested_at, tier, month, pokemon_name, m.key AS move_name,
       (m.value ->> '$')::DOUBLE AS move_usage_pct
FROM landed_entries, json_each(entry, '$.Moves') m
WHERE is_last AND m.key IS NOT NULL
