SELECT digest, e.key AS pokemon_name, m.key AS move_name,
       if(m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(m.value AS DOUBLE), NULL) AS move_usage_pct
FROM (SELECT DISTINCT md5(payload) AS digest, payload FROM raw_movesets WHERE json_type(payload, '$.data') = 'OBJECT'),
     json_each(payload, '$.data') e, json_each(e.value, '$.Moves') m
WHERE json_type(e.value, '$.Moves') = 'OBJECT'
