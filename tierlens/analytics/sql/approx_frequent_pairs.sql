SELECT least(pokemon_name, teammate_name) AS name_1, greatest(pokemon_name, teammate_name) AS name_2,
       count(DISTINCT (tier, month)) AS snapshots,
       (SELECT count(DISTINCT (tier, month)) FROM raw_teammates) AS total_snapshots
FROM raw_teammates
WHERE pokemon_name <> teammate_name
GROUP BY name_1, name_2
HAVING 100 * snapshots >= (SELECT count(DISTINCT (tier, month)) FROM raw_teammates)
