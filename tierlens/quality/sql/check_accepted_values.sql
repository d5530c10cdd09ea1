SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stage_moves' AS model, damage_class AS value FROM stage_moves
    UNION ALL SELECT 'dim_moves', damage_class FROM dim_moves
)
WHERE value NOT IN ('physical', 'special', 'status')
GROUP BY ALL
