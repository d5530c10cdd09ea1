WITH loads AS (
    SELECT DISTINCT ON (pokemon_id, ingested_at) pokemon_id, ingested_at,
           struct_pack(pokemon_name, type_1, type_2, hp, attack, defense, sp_attack, sp_defense, speed) AS tracked
    FROM pokemon_profiles
    ORDER BY age
),
changes AS (
    SELECT * FROM loads
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY pokemon_id ORDER BY ingested_at)
)
SELECT pokemon_id, row_number() OVER in_order AS version, ingested_at AS valid_from,
       lead(ingested_at) OVER in_order AS valid_to, tracked.*
FROM changes
WINDOW in_order AS (PARTITION BY pokemon_id ORDER BY ingested_at)
