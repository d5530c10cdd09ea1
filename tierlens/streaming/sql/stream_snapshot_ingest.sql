SELECT response_id, tier, month, to_timestamp(floor(epoch(fetched_at))) AS ingested_at, usage_rows, teammate_rows,
       (SELECT pokemon_name FROM landed_entries e WHERE e.response_id = r.response_id AND rank = 1) AS lead_name
FROM response_row_counts r
WHERE outcome = 'loaded'
