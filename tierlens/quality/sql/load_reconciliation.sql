WITH documents AS (
    SELECT tier, month, ingested_at, count(*) AS documents, max(payload) AS payload FROM raw_movesets GROUP BY ALL
),
loads AS (
    SELECT tier, month, ingested_at, coalesce(documents, 0) AS documents, coalesce(u.n, 0) AS usage_rows,
           coalesce(t.n, 0) AS teammate_rows,
           if(payload IS NULL, NULL, coalesce(len(json_keys(payload, '$.data')), 0)) AS expected_usage,
           len(flatten(json_keys(payload, '$.data.*.Teammates'))) AS expected_teammates
    FROM documents
    FULL JOIN (SELECT tier, month, ingested_at, count(*) AS n FROM raw_usage GROUP BY ALL) u
        USING (tier, month, ingested_at)
    FULL JOIN (SELECT tier, month, ingested_at, count(*) AS n FROM raw_teammates GROUP BY ALL) t
        USING (tier, month, ingested_at)
)
SELECT *, CASE WHEN documents = 0 THEN 'no_document'
               WHEN usage_rows < expected_usage OR teammate_rows < expected_teammates THEN 'short'
               WHEN (documents, usage_rows, teammate_rows) = (1, expected_usage, expected_teammates) THEN 'complete'
               ELSE 'repeated' END AS status
FROM loads
