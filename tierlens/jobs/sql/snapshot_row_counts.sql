SELECT tier, month, count(usage_key) AS usage_rows, count(moveset_key) AS move_rows,
       count(teammate_id) AS teammate_rows, coalesce(sum(raw_count), 0)::BIGINT AS raw_count_total
FROM (
    SELECT * FROM fct_usage
    UNION ALL BY NAME SELECT * FROM fct_moveset
    UNION ALL BY NAME SELECT * FROM stage_teammates
)
GROUP BY ALL
