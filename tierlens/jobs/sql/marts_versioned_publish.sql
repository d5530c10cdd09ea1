WITH summaries AS (
    SELECT 1::BIGINT AS version, *
    FROM {build_marts of the loads where ingested_at < TIMESTAMPTZ '2026-03-01 00:00:00Z'}
    UNION ALL
    SELECT 2, * FROM {build_marts of the loads where ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00Z'}
    UNION ALL
    SELECT 3, * FROM {build_marts of the loads where true}
), readers(reader, sees) AS (
    VALUES ('during', 1), ('held', 1), ('latest', 3), ('previous', 2), ('expired', NULL)
)
SELECT reader, mart_name AS mart, summaries.* EXCLUDE (mart)
FROM readers CROSS JOIN (SELECT DISTINCT mart AS mart_name FROM summaries)
    LEFT JOIN summaries ON version = sees AND mart = mart_name
