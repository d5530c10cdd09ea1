SELECT TRY_CAST(payload ->> 'id' AS BIGINT) AS type_id, payload ->> 'name' AS type_name,
       lists ->> 'double_damage_to' AS double_damage_to, lists ->> 'half_damage_to' AS half_damage_to,
       lists ->> 'no_damage_to' AS no_damage_to, lists ->> 'double_damage_from' AS double_damage_from,
       lists ->> 'half_damage_from' AS half_damage_from, lists ->> 'no_damage_from' AS no_damage_from,
       ingested_at, source_url, row_number() OVER (PARTITION BY type_id ORDER BY ingested_at DESC, payload DESC) AS age
FROM (SELECT *, payload -> 'damage_relations' AS lists FROM raw_types)
