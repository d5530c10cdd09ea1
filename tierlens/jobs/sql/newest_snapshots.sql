SELECT TIMESTAMPTZ '2026-05-07 06:00:00+00' AS ingested_at, tier, month, url AS source_url, body AS payload
FROM snapshot_attempts
JOIN era_month_ages USING (month)
WHERE is_last AND outcome = 'loaded' AND age = 1 AND regexp_extract(tier, '^gen([0-9])[a-z]+$', 1) = generation::VARCHAR
