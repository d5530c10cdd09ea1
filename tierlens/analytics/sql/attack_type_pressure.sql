SELECT tier, month, attacking_type, sum(multiplier * usage_pct) / sum(usage_pct) AS mean_multiplier,
       sum(if(multiplier >= 2, usage_pct, 0)) / sum(usage_pct) AS weak_share,
       sum(if(multiplier = 0, usage_pct, 0)) / sum(usage_pct) AS immune_share
FROM linked_usage
JOIN entity_multipliers USING (pokemon_id)
WHERE usage_pct > 0
GROUP BY ALL
