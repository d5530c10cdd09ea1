SELECT tier, month, source_url, coalesce(outcome, 'skipped') AS outcome
FROM snapshot_manifest
LEFT JOIN (SELECT tier, month, outcome FROM snapshot_attempts WHERE is_last) USING (tier, month)
