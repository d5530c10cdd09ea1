SELECT tier, month, pokemon_name,
       row_number() OVER (PARTITION BY tier, month, pokemon_name ORDER BY score DESC, counter_name) AS position,
       counter_name, score
FROM (
    SELECT tier, month, defender.pokemon_name, attack.pokemon_name AS counter_name,
           round(sum(move_usage_pct * power * coalesce(multiplier, 1) * coalesce(accuracy, 100) / 100)
                 / sum(move_usage_pct), 6) AS score
    FROM linked_usage defender
    JOIN linked_moves attack USING (tier, month)
    LEFT JOIN entity_multipliers against ON against.pokemon_id = defender.pokemon_id AND attacking_type = move_type
    WHERE defender.pokemon_id IS NOT NULL AND move_usage_pct > 0 AND power > 0
    GROUP BY ALL
)
WHERE score > 0 AND counter_name != pokemon_name
QUALIFY position <= 3
