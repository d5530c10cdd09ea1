WITH keyed AS (
    SELECT 'dim_pokemon' AS mart, pokemon_key AS key, false AS is_unlinked FROM dim_pokemon
    UNION ALL SELECT 'dim_moves', move_key, false FROM dim_moves
    UNION ALL SELECT 'dim_abilities', ability_key, false FROM dim_abilities
    UNION ALL SELECT 'dim_tiers', tier_key, false FROM dim_tiers
    UNION ALL SELECT 'dim_months', month_key, false FROM dim_months
    UNION ALL SELECT 'fct_usage', usage_key, (pokemon_key || tier_key || month_key) IS NULL FROM fct_usage
    UNION ALL SELECT 'fct_moveset', moveset_key, (pokemon_key || move_key || tier_key || month_key) IS NULL
              FROM fct_moveset
)
SELECT mart, count(key) AS row_count, count(DISTINCT key) AS distinct_keys, min(key) AS min_key, max(key) AS max_key,
       count(*) FILTER (is_unlinked) AS unlinked_rows
FROM unnest(['dim_pokemon', 'dim_moves', 'dim_abilities', 'dim_tiers', 'dim_months', 'fct_usage', 'fct_moveset'])
    AS marts (mart)
LEFT JOIN keyed USING (mart)
GROUP BY mart
