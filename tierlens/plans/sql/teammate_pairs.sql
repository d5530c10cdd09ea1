SELECT teammate_id, pokemon_name, teammate_name, tier, month, usage_rate AS co_occurrence_rate, pokemon_usage_pct,
       pokemon_rank, teammate_usage_pct, teammate_rank
FROM stage_teammates
NATURAL LEFT JOIN (SELECT tier, month, pokemon_name, usage_pct, rank FROM stage_usage)
    AS sources (tier, month, pokemon_name, pokemon_usage_pct, pokemon_rank)
NATURAL LEFT JOIN (SELECT tier, month, pokemon_name, usage_pct, rank FROM stage_usage)
    AS targets (tier, month, teammate_name, teammate_usage_pct, teammate_rank)
