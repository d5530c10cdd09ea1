WITH past AS (
    SELECT DISTINCT ON (pokemon_name, tier, month) *
    FROM raw_usage
    WHERE ingested_at < TIMESTAMPTZ '2026-04-08 00:00:00+00'
    ORDER BY ingested_at DESC, usage_pct DESC, rank DESC, raw_count DESC
),
stored AS (
    SELECT pokemon_name, tier, month, (usage_pct, rank, raw_count) AS own,
           (lag(month) OVER series, lag(usage_pct) OVER series, lag(rank) OVER series) AS previous
    FROM past
    WINDOW series AS (PARTITION BY pokemon_name, tier ORDER BY month)
)
SELECT pokemon_name, tier, month,
       CASE WHEN own IS NULL THEN 'inserted' WHEN own <> (usage_pct, rank, raw_count) THEN 'corrected'
            WHEN previous IS DISTINCT FROM (prev_month, prev_usage_pct, prev_rank) THEN 'relinked' END AS action,
       usage_pct, rank, prev_month, usage_pct_delta, rank_change
FROM usage_trends
NATURAL LEFT JOIN stored
WHERE action IS NOT NULL
