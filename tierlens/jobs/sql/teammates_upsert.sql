WITH past AS (
    SELECT DISTINCT ON (pokemon_name, teammate_name, tier, month)
           * EXCLUDE (ingested_at) RENAME (usage_rate AS old_rate)
    FROM raw_teammates
    WHERE ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    ORDER BY ingested_at DESC, usage_rate DESC
)
SELECT pokemon_name, teammate_name, tier, month, usage_rate, ingested_at,
       CASE WHEN old_rate IS NULL THEN 'inserted' WHEN ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'kept'
            WHEN old_rate <> usage_rate THEN 'updated' ELSE 'confirmed' END AS action
FROM stage_teammates
NATURAL LEFT JOIN past
