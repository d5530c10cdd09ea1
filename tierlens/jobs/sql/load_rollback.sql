SELECT model, coalesce(earlier.row_key, later.row_key) AS row_key,
    CASE WHEN later.row_key IS NULL THEN 'deleted' WHEN earlier.row_key IS NULL THEN 'restored'
        ELSE 'updated' END AS action,
    earlier.measure AS old_value, later.measure AS new_value
FROM {compared_model_rows of the loads where true} earlier
    FULL JOIN {compared_model_rows of the loads where raw_table NOT IN ('raw_usage', 'raw_teammates', 'raw_movesets')
        OR ingested_at NOT IN (TIMESTAMPTZ '2026-04-07 06:00:06Z', TIMESTAMPTZ '2026-04-22 08:31:17Z')} later
    USING (model, natural_key)
WHERE earlier.contents IS DISTINCT FROM later.contents
