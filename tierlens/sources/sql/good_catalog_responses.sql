SELECT url, if(json_valid(body), body, 'null') AS document
FROM (
    SELECT * FROM catalog_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
)
WHERE http_status = 200 AND json_type(document) = 'OBJECT'
