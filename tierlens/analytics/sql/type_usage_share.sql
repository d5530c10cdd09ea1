WITH typed AS (
    SELECT *, if(coalesce(type_1, type_2) IS NULL, ['unknown'], list_distinct([type_1, type_2])) AS types
    FROM linked_usage
    WHERE usage_pct > 0
)
SELECT tier, month, type_name, count(*) AS entities, sum(part) AS usage_total,
       sum(part) / sum(sum(part)) OVER (PARTITION BY tier, month) AS usage_share
FROM (SELECT tier, month, unnest(types) AS type_name, usage_pct / len(types) AS part FROM typed)
GROUP BY tier, month, type_name
