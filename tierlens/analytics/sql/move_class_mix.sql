SELECT tier, month, class AS damage_class, count(*) AS fact_rows,
       sum(move_usage_pct) / sum(sum(move_usage_pct)) OVER (PARTITION BY tier, month) AS weight_share,
       sum(power * move_usage_pct) / sum(move_usage_pct) FILTER (power IS NOT NULL) AS avg_power,
       sum(if(move_type IN (type_1, type_2), move_usage_pct, 0)) / sum(move_usage_pct) AS same_type_share
FROM (SELECT *, coalesce(damage_class, 'unknown') AS class FROM linked_moves WHERE move_usage_pct > 0)
GROUP BY tier, month, class
