WITH loads AS (
    SELECT tier, month, ingested_at, pokemon_name, max(struct_pack(usage_pct, rank, raw_count)) AS figures
    FROM raw_usage
    GROUP BY ALL
),
reloads AS (
    SELECT *, lag(ingested_at) OVER (PARTITION BY tier, month ORDER BY ingested_at) AS prev_ingested_at
    FROM (SELECT DISTINCT tier, month, ingested_at FROM raw_usage)
    QUALIFY prev_ingested_at IS NOT NULL
),
later AS (SELECT r.*, pokemon_name, figures AS now FROM reloads r JOIN loads USING (tier, month, ingested_at)),
earlier AS (
    SELECT r.*, pokemon_name, figures AS was
    FROM reloads r JOIN loads l ON l.tier = r.tier AND l.month = r.month AND l.ingested_at = prev_ingested_at
)
SELECT tier, month, ingested_at, pokemon_name, prev_ingested_at,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       now.usage_pct, now.rank, was.usage_pct AS prev_usage_pct, was.rank AS prev_rank
FROM later FULL JOIN earlier USING (tier, month, ingested_at, prev_ingested_at, pokemon_name)
WHERE now IS DISTINCT FROM was
