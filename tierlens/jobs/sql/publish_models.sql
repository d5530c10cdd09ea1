SELECT model, layer, if(layer = 'marts', 'table', 'view') AS kind, early.size AS rows_published,
    if(layer = 'marts', early.size, late.size) AS rows_after_append, late.size AS rows_after_rebuild
FROM {model_sizes of the loads where ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00Z'} early
    JOIN {model_sizes of the loads where true} late USING (model, layer)
