SELECT md5(move_id::VARCHAR) AS move_key, * EXCLUDE (ingested_at, source_url, age)
FROM move_loads
WHERE age = 1 AND move_id IS NOT NULL
