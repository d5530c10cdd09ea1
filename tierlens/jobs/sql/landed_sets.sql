SELECT TIMESTAMPTZ '2026-05-07 06:00:00+00' AS ingested_at, url AS source_url, body AS payload
FROM (SELECT DISTINCT ON (url) * FROM feed_responses ORDER BY fetched_at DESC, response_id DESC)
WHERE url LIKE '%/sets/%' AND http_status = 200 AND json_valid(body)
