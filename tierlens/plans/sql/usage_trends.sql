SELECT now.* EXCLUDE (ingested_at), earlier.month AS prev_month, earlier.usage_pct AS prev_usage_pct,
       earlier.rank AS prev_rank, now.usage_pct - earlier.usage_pct AS usage_pct_delta,
       earlier.rank - now.rank AS rank_change
FROM stage_usage now
ASOF LEFT JOIN stage_usage earlier
    ON now.pokemon_name = earlier.pokemon_name AND now.tier = earlier.tier AND now.month > earlier.month
