SELECT * EXCLUDE (stats), types_json ->> '/0/type/name' AS type_1, types_json ->> '/1/type/name' AS type_2,
       stats[1] AS hp, stats[2] AS attack, stats[3] AS defense, stats[4] AS sp_attack, stats[5] AS sp_defense,
       stats[6] AS speed
FROM (
    SELECT *, [TRY_CAST(stats_json ->> format('/{}/base_stat', i) AS BIGINT) FOR i IN range(6)] AS stats
    FROM pokemon_loads
    WHERE pokemon_id IS NOT NULL
)
