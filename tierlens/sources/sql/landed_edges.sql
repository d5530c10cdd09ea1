SELECT response_id, is_last, tier, month, pokemon_name, t.key AS teammate_name, (t.value ->> '$')::DOUBLE AS usage_rate
FROM landed_entries, json_each(entry, '$.Teammates') t
WHERE t.key IS NOT NULL
