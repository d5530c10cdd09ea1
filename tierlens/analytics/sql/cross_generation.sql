WITH details AS (
    SELECT pokemon_name,
           {generation: generation, best_rank: min(rank),
            avg_usage_pct: round(avg(usage_pct)::DECIMAL(30, 9), 3)::DOUBLE} AS detail
    FROM stage_usage
    JOIN dim_tiers ON tier_id = tier
    WHERE rank <= 20 AND tier_name = 'ou'
    GROUP BY pokemon_name, tier, generation
)
SELECT pokemon_name, count(DISTINCT detail.generation) AS gens_in_top_20, list_sort(list(detail)) AS gen_details
FROM details
GROUP BY pokemon_name
HAVING gens_in_top_20 >= 2
ORDER BY gens_in_top_20 DESC, pokemon_name
LIMIT 20
