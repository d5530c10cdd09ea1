WITH entities AS (SELECT * FROM pokemon_loads WHERE age = 1 AND pokemon_id IS NOT NULL),
abilities AS (SELECT * FROM ability_loads WHERE age = 1 AND ability_id IS NOT NULL),
by_entity AS (
    SELECT DISTINCT ON (pokemon_id, ability_name) pokemon_id, pokemon_name, value ->> '/ability/name' AS ability_name,
           if(json_type(value, '/slot') LIKE '%BIGINT', TRY_CAST(value ->> 'slot' AS BIGINT), NULL) AS slot,
           if(json_type(value, '/is_hidden') = 'BOOLEAN', (value ->> 'is_hidden') = 'true', NULL) AS is_hidden
    FROM entities, json_each(if(abilities_json LIKE '[%', abilities_json, '[]'))
    WHERE json_type(value, '/ability/name') = 'VARCHAR'
    ORDER BY key::INT
),
by_ability AS (
    SELECT DISTINCT ability_id, ability_name, value ->> '/pokemon/name' AS pokemon_name
    FROM abilities, json_each(if(pokemon_json LIKE '[%', pokemon_json, '[]'))
    WHERE json_type(value, '/pokemon/name') = 'VARCHAR'
)
SELECT pokemon_id, pokemon_name, ability_id, ability_name, max(slot) AS slot, max(is_hidden) AS is_hidden,
       if(count(*) = 2, 'both', max(side)) AS listed_by
FROM (
    SELECT by_entity.*, ability_id, 'entity' AS side FROM by_entity LEFT JOIN abilities USING (ability_name)
    UNION ALL BY NAME
    SELECT by_ability.*, pokemon_id, 'ability' AS side FROM by_ability LEFT JOIN entities USING (pokemon_name)
)
GROUP BY ALL
