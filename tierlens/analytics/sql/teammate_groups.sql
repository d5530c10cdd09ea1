WITH RECURSIVE favourites AS (
    SELECT tier, month, pokemon_name, teammate_name FROM partnerships
    QUALIFY row_number() OVER (PARTITION BY tier, month, pokemon_name ORDER BY usage_rate DESC, teammate_name) <= 3
),
links AS (
    SELECT f.* FROM favourites f JOIN favourites back USING (tier, month)
    WHERE back.pokemon_name = f.teammate_name AND back.teammate_name = f.pokemon_name
),
reach (tier, month, origin, pokemon_name) AS (
    SELECT tier, month, name, name FROM (SELECT *, unnest([pokemon_name, teammate_name]) AS name FROM partnerships)
    UNION
    SELECT tier, month, origin, teammate_name FROM reach JOIN links USING (tier, month, pokemon_name)
)
SELECT tier, month, origin AS pokemon_name, min(reach.pokemon_name) AS group_name, count(*) AS group_size
FROM reach
GROUP BY tier, month, origin
