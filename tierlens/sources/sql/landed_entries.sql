SELECT response_id, is_last, tier, month, e.key AS pokemon_name, e.value AS entry,
       coalesce((e.value ->> 'usage')::DOUBLE, 0) AS usage_pct,
       row_number() OVER (PARTITION BY response_id ORDER BY usage_pct DESC, e.id) AS rank,
       coalesce((e.value ->> 'Raw count')::BIGINT, 0) AS raw_count
FROM snapshot_attempts, json_each(if(outcome = 'loaded', body, '{}'), '$.data') e
WHERE e.key IS NOT NULL
