WITH RECURSIVE visited AS (
    SELECT url, document ->> 'next' AS next FROM good_catalog_responses WHERE url LIKE '%&offset=0'
    UNION
    SELECT page.url, document ->> 'next' FROM visited JOIN good_catalog_responses page ON page.url = visited.next
),
mentions AS (SELECT * FROM resource_manifest WHERE url IS NOT NULL AND page_url IN (SELECT url FROM visited)),
counts AS (
    SELECT e.*, (SELECT count(*) FROM visited WHERE url LIKE '%/' || e.endpoint || '?%') AS pages_read,
           (SELECT count(*) FROM mentions m WHERE m.endpoint = e.endpoint AND outcome = 'loaded') AS rows_loaded,
           (SELECT count(*) FROM mentions m WHERE m.endpoint = e.endpoint AND outcome = 'failed') AS failures
    FROM endpoint_tables e
)
SELECT * FROM counts
UNION ALL
SELECT 'total', NULL, sum(pages_read)::BIGINT, sum(rows_loaded)::BIGINT, sum(failures)::BIGINT FROM counts
