SELECT tier, month, url AS source_url, count(*) OVER (PARTITION BY tier, month) AS attempts, outcome
FROM snapshot_attempts
QUALIFY is_last
