WITH played AS (
    SELECT tier, month, pokemon_name, usage_pct, sum(usage_pct) OVER (PARTITION BY tier, month) - usage_pct AS rest
    FROM stage_usage
    WHERE usage_pct > 0
)
SELECT e.tier, e.month, e.pokemon_name, teammate_name,
       usage_rate / sum(usage_rate) OVER (PARTITION BY e.tier, e.month, e.pokemon_name) AS edge_share,
       target.usage_pct / source.rest AS expected_share, edge_share / expected_share AS lift
FROM partnerships e
JOIN played source USING (tier, month, pokemon_name)
JOIN played target ON target.tier = e.tier AND target.month = e.month AND target.pokemon_name = teammate_name
