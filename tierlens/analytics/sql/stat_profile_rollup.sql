SELECT CASE grouping(generation, tier, month) WHEN 0 THEN 'month' WHEN 1 THEN 'tier' WHEN 3 THEN 'generation'
            ELSE 'all' END AS level,
       generation, tier, month, count(*) AS fact_rows, count(DISTINCT pokemon_id) AS entities,
       sum(base_stat_total * usage_pct) / sum(usage_pct) AS avg_base_stat_total,
       sum(speed * usage_pct) / sum(usage_pct) AS avg_speed
FROM linked_usage
JOIN dim_tiers ON tier_id = tier
WHERE usage_pct > 0 AND base_stat_total IS NOT NULL
GROUP BY ROLLUP (generation, tier, month)
HAVING count(*) > 0
