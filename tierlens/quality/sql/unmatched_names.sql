SELECT fact, kind, name, count(*) AS fact_rows, count(DISTINCT tier) AS tiers, min(month) AS first_month,
       max(month) AS last_month
FROM (
    SELECT 'fct_usage' AS fact, 'entity' AS kind, pokemon_name AS name, tier, month
    FROM fct_usage WHERE pokemon_key IS NULL
    UNION ALL SELECT 'fct_moveset', 'entity', pokemon_name, tier, month FROM fct_moveset WHERE pokemon_key IS NULL
    UNION ALL SELECT 'fct_moveset', 'move', move_name, tier, month FROM fct_moveset WHERE move_key IS NULL
)
GROUP BY ALL
