WITH team_types AS (
    SELECT DISTINCT team_id, tier, unnest([type_1, type_2]) AS attacking_type
    FROM roster_members JOIN entity_by_name ON entity = member
),
opponents AS (SELECT * FROM linked_usage QUALIFY month = max(month) OVER (PARTITION BY tier))
SELECT team_id, pokemon_name AS opponent_name, rank AS opponent_rank, max(coalesce(multiplier, 1)) AS best_multiplier
FROM team_types
JOIN opponents USING (tier)
LEFT JOIN entity_multipliers USING (pokemon_id, attacking_type)
WHERE rank <= 20 AND pokemon_id IS NOT NULL AND attacking_type IS NOT NULL
GROUP BY ALL
HAVING best_multiplier < 2
