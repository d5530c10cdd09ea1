SELECT tier, row_number() OVER (PARTITION BY tier ORDER BY abs(usage_pct_delta) DESC, pokemon_name, month) AS position,
       pokemon_name, month, prev_month, usage_pct, prev_usage_pct, usage_pct_delta, rank, rank_change
FROM usage_trends
WHERE prev_month IS NOT NULL
QUALIFY position <= 20
