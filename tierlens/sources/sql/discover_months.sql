SELECT DISTINCT unnest(regexp_extract_all(body, 'href="([0-9]{4}-[0-9]{2})/"', 1)) AS month
FROM feed_responses
WHERE http_status = 200 AND url LIKE '%/stats/'
