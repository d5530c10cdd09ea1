SELECT raw_table, month, count(*) - count(kept_at) AS rows_before, count(kept_at) AS rows_after,
       min(kept_at) AS oldest_kept
FROM (
    SELECT 'raw_usage' AS raw_table, month, ingested_at AS kept_at FROM stage_usage
    UNION ALL SELECT 'raw_teammates', month, ingested_at FROM stage_teammates
    UNION ALL SELECT 'raw_movesets', month, ingested_at FROM stage_movesets
    UNION ALL SELECT 'raw_usage', month, NULL FROM raw_usage
    UNION ALL SELECT 'raw_teammates', month, NULL FROM raw_teammates
    UNION ALL SELECT 'raw_movesets', month, NULL FROM raw_movesets
)
GROUP BY ALL
