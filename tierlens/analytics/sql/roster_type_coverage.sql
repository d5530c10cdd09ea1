WITH best AS (
    SELECT team_id, defending_type, max(effectiveness) AS multiplier
    FROM roster_members JOIN name_effectiveness USING (member)
    GROUP BY ALL
),
matched AS (
    SELECT team_id, count(DISTINCT pokemon_id) AS entities
    FROM roster_members JOIN dim_pokemon ON member = lower(pokemon_name)
    GROUP BY ALL
)
SELECT team_id, coalesce(entities, 0) AS matched_entities, count(*) FILTER (multiplier >= 2) AS super_effective,
       count(*) FILTER (multiplier = 1) AS neutral, count(*) FILTER (multiplier = 0.5) AS resisted,
       count(*) FILTER (multiplier = 0) AS immune,
       list_sort(list_distinct(list(if(multiplier < 1, defending_type, NULL)))) AS walls
FROM team_rosters
LEFT JOIN matched USING (team_id)
LEFT JOIN best USING (team_id)
GROUP BY team_id, entities
