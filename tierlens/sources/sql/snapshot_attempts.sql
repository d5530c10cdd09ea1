WITH located AS (
    SELECT DISTINCT *, regexp_extract(url, '/([0-9]{4}-[0-9]{2})/chaos/([a-z0-9]+)-([0-9]+)\.json$',
                                      ['month', 'tier', 'rating']) AS part
    FROM feed_responses
),
parsed AS (
    SELECT response_id, fetched_at, url, http_status, body, part.tier AS tier, part.month AS month,
           if(json_valid(body), body, 'null') AS document
    FROM located
    WHERE part.rating = if(regexp_full_match(part.tier, 'gen[0-9]+ou'), '1695', '1630')
),
entries AS (
    SELECT response_id, e.value AS entry, e.type FROM parsed, json_each(document, '$.data') e
),
fields AS (
    SELECT response_id, f.key, f.value, f.type FROM entries, json_each(entry) f WHERE f.type <> 'NULL'
),
faulty AS (
    SELECT response_id FROM parsed
    WHERE json_type(document) <> 'OBJECT' OR json_type(document, '$.data') NOT IN ('OBJECT', 'NULL')
    UNION
    SELECT response_id FROM parsed, json_tree(document) t GROUP BY response_id, t.parent, t.key HAVING count(*) > 1
    UNION
    SELECT response_id FROM entries WHERE type NOT IN ('OBJECT', 'NULL')
    UNION
    SELECT response_id FROM fields
    WHERE (key = 'usage' AND type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
       OR (key = 'Raw count' AND type NOT IN ('BIGINT', 'UBIGINT'))
       OR (key IN ('Teammates', 'Moves') AND type <> 'OBJECT')
    UNION
    SELECT response_id FROM fields f, json_each(f.value) weight
    WHERE f.key IN ('Teammates', 'Moves') AND weight.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
)
SELECT * EXCLUDE (document),
       CASE WHEN http_status = 404 THEN 'skipped'
            WHEN http_status = 200 AND response_id NOT IN (SELECT response_id FROM faulty) THEN 'loaded'
            ELSE 'failed' END AS outcome,
       row_number() OVER (PARTITION BY tier, month ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_last
FROM parsed
