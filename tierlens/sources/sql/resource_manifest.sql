WITH stubs AS (
    SELECT page.url AS page_url, s.key::BIGINT + 1 AS position, regexp_extract(page.url, '([^/?]*)\?', 1) AS endpoint,
           s.value ->> 'name' AS name, s.value ->> 'url' AS url
    FROM good_catalog_responses page, json_each(page.document, '$.results') s
    WHERE json_type(page.document, '$.results') = 'ARRAY'
)
SELECT page_url, position, endpoint, raw_table, name, url,
       if(url IN (SELECT url FROM good_catalog_responses), 'loaded', 'failed') AS outcome
FROM stubs
JOIN endpoint_tables USING (endpoint)
