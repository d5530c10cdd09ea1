SELECT pokemon_name, move_name, tier, month,
       list_sort(list_distinct([if(tier_key IS NULL, 'tier_key', NULL), if(month_key IS NULL, 'month_key', NULL),
                                if(move_usage_pct IS NULL, 'move_usage_pct', NULL)])) AS null_columns
FROM move_usage
WHERE len(null_columns) > 0
