SELECT *, count(*) AS orphan_rows
FROM (
    SELECT 'stage_teammates' AS model, 'teammate_name' AS column_name, teammate_name AS value
    FROM stage_teammates ANTI JOIN stage_usage u ON u.pokemon_name = teammate_name
    UNION ALL SELECT 'stage_movesets', 'tier', tier FROM stage_movesets ANTI JOIN dim_tiers ON tier_id = tier
    UNION ALL SELECT 'movepool', 'move_name', move_name FROM movepool ANTI JOIN dim_moves USING (move_name)
)
GROUP BY ALL
