SELECT DISTINCT ON (tier, month)
       md5(tier || '-' || month) AS moveset_file_id, tier, month, source_url, payload, ingested_at
FROM raw_movesets
ORDER BY ingested_at DESC, payload DESC, source_url DESC
