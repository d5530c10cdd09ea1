SELECT source, to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start, count(*) AS responses,
       count(*) FILTER (http_status = 200) AS ok, count(*) FILTER (http_status = 404) AS not_found,
       count(*) FILTER (http_status IS NULL OR http_status IN (429, 500, 502, 503, 504)) AS retryable,
       responses - ok - not_found - retryable AS refused
FROM (
    SELECT 'feed_responses' AS source, * FROM feed_responses
    UNION SELECT 'catalog_responses', * FROM catalog_responses
)
GROUP BY source, window_start
