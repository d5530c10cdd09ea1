SELECT DISTINCT md5(month) AS month_key, month AS month_id,
       TRY_CAST(regexp_extract(month[1:4], '^[0-9]+$') AS BIGINT) AS year,
       TRY_CAST(regexp_extract(month[6:7], '^[0-9]+$') AS BIGINT) AS month_number,
       TRY_CAST(regexp_extract(month, '^[0-9]{4}-[0-9]{2}$') || '-01' AS DATE) AS month_start_date
FROM raw_usage
