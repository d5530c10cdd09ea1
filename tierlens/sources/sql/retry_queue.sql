WITH unanswered AS (
    SELECT *
    FROM (
        SELECT 'feed_responses' AS source, * FROM feed_responses
        UNION SELECT 'catalog_responses', * FROM catalog_responses
    )
    QUALIFY bool_and(http_status IS NULL OR http_status IN (429, 500, 502, 503, 504))
        OVER (PARTITION BY source, url ORDER BY fetched_at DESC, response_id DESC)
)
SELECT source, url, count(*) AS failures, last(http_status ORDER BY fetched_at, response_id) AS last_status,
       CASE WHEN count(*) < 5 THEN max(fetched_at) + to_seconds(2 ** count(*)) END AS retry_at
FROM unanswered
GROUP BY source, url
