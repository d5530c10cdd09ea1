SELECT DISTINCT ON (pokemon_name, tier)
       pokemon_name, tier, month, usage_pct, rank, prev_month, usage_pct_delta, rank_change
FROM usage_trends
ORDER BY month DESC
