WITH past AS (
    SELECT DISTINCT ON (tier, month) tier, month, md5(payload) AS digest
    FROM raw_movesets
    WHERE ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    ORDER BY ingested_at DESC, payload DESC
),
compared AS (
    SELECT *
    FROM (SELECT tier, month, pokemon_name, move_name, [move_usage_pct] AS was
          FROM past JOIN document_moves USING (digest))
    NATURAL FULL JOIN (SELECT tier, month, pokemon_name, move_name, [move_usage_pct] AS now FROM move_usage)
)
SELECT tier, month, ingested_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS replaced, count(was) AS rows_before,
       count(now) AS rows_after, count(now) FILTER (was IS NULL) AS added, count(was) FILTER (now IS NULL) AS removed,
       count(was) FILTER (now IS NOT NULL AND was[1] IS DISTINCT FROM now[1]) AS changed
FROM stage_movesets
LEFT JOIN compared USING (tier, month)
GROUP BY ALL
