SELECT tier, month, chain_id, base_species, count(*) AS members, sum(usage_pct) AS usage_total, min(rank) AS best_rank,
       first(pokemon_name ORDER BY rank, pokemon_name) AS best_member
FROM linked_usage
JOIN (SELECT DISTINCT ON (species_name) * FROM evolution_tree ORDER BY chain_id) USING (species_name)
GROUP BY ALL
