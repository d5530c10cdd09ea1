SELECT 'stage_pokemon' AS model, 'staging' AS layer, count(*) AS size FROM stage_pokemon
UNION ALL SELECT 'stage_moves', 'staging', count(*) FROM stage_moves
UNION ALL SELECT 'stage_types', 'staging', count(*) FROM stage_types
UNION ALL SELECT 'stage_abilities', 'staging', count(*) FROM stage_abilities
UNION ALL SELECT 'stage_evolutions', 'staging', count(*) FROM stage_evolutions
UNION ALL SELECT 'stage_usage', 'staging', count(*) FROM stage_usage
UNION ALL SELECT 'stage_teammates', 'staging', count(*) FROM stage_teammates
UNION ALL SELECT 'stage_movesets', 'staging', count(*) FROM stage_movesets
UNION ALL SELECT 'stage_sets', 'staging', count(*) FROM stage_sets
UNION ALL SELECT 'movepool', 'intermediate', count(*) FROM movepool
UNION ALL SELECT 'type_matchups', 'intermediate', count(*) FROM type_matchups
UNION ALL SELECT 'usage_trends', 'intermediate', count(*) FROM usage_trends
UNION ALL SELECT 'teammate_pairs', 'intermediate', count(*) FROM teammate_pairs
UNION ALL SELECT 'dim_pokemon', 'marts', count(*) FROM dim_pokemon
UNION ALL SELECT 'dim_moves', 'marts', count(*) FROM dim_moves
UNION ALL SELECT 'dim_abilities', 'marts', count(*) FROM dim_abilities
UNION ALL SELECT 'dim_tiers', 'marts', count(*) FROM dim_tiers
UNION ALL SELECT 'dim_months', 'marts', count(*) FROM dim_months
UNION ALL SELECT 'fct_usage', 'marts', count(*) FROM fct_usage
UNION ALL SELECT 'fct_moveset', 'marts', count(*) FROM fct_moveset
