SELECT mart, late.row_key, if(early.row_key IS NULL, 'inserted', 'updated') AS action, late.pokemon_key, late.move_key
FROM {catalog_linked_rows of the loads where true} late
    LEFT JOIN {catalog_linked_rows of the loads where raw_table IN ('raw_usage', 'raw_movesets')
        OR ingested_at < TIMESTAMPTZ '2026-02-01 00:00:00Z'} early
    USING (mart, natural_key)
WHERE early.contents IS DISTINCT FROM late.contents
