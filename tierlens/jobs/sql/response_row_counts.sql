SELECT a.*, (SELECT count(*) FROM landed_entries e WHERE e.response_id = a.response_id) AS usage_rows,
       (outcome = 'loaded')::BIGINT AS moveset_rows,
       (SELECT count(usage_rate) FROM landed_edges e WHERE e.response_id = a.response_id) AS teammate_rows,
       (SELECT count(*) FROM landed_edges e WHERE e.response_id = a.response_id AND usage_rate IS NULL) AS rejected_rows
FROM snapshot_attempts a
