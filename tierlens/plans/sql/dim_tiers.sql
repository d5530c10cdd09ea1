SELECT DISTINCT md5(tier) AS tier_key, tier AS tier_id,
       TRY_CAST(regexp_extract(tier, 'gen([0-9]+)', 1) AS BIGINT) AS generation,
       nullif(regexp_extract(tier, 'gen[0-9]+(.+)', 1), '') AS tier_name
FROM raw_usage
