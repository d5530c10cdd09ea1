WITH documents AS (SELECT DISTINCT ON (source_url) * FROM raw_sets ORDER BY ingested_at DESC, payload DESC),
slots AS (
    SELECT source_url, e.key AS pokemon_name, t.key AS tier, s.key AS set_name, TRY_CAST(m.key AS BIGINT) + 1 AS slot,
           if(m.type = 'ARRAY', m.value, json_array(m.value)) AS choices
    FROM (SELECT * FROM documents WHERE json_type(payload) = 'OBJECT'),
         json_each(payload) e, json_each(e.value) t, json_each(t.value) s, json_each(s.value, '$.moves') m
    WHERE e.type = 'OBJECT' AND t.type = 'OBJECT' AND json_type(s.value, '$.moves') = 'ARRAY'
),
recommended AS (
    SELECT slots.* EXCLUDE (choices), c.key::BIGINT + 1 AS choice, c.value ->> '$' AS move_name,
           (SELECT max(month) FROM raw_movesets r WHERE r.tier = slots.tier) AS month
    FROM slots, json_each(choices) c
    WHERE c.type = 'VARCHAR'
)
SELECT r.*, max(move_usage_pct) AS observed_usage
FROM recommended r
LEFT JOIN move_usage u
    ON u.tier = r.tier AND u.month = r.month AND u.pokemon_name = r.pokemon_name
   AND lower(replace(u.move_name, ' ', '-')) = lower(replace(r.move_name, ' ', '-'))
GROUP BY ALL
