SELECT tier, month, pokemon_name, move_name, move_usage_pct,
       if(tier IN (SELECT tier FROM raw_usage), md5(tier), NULL) AS tier_key,
       if(month IN (SELECT month FROM raw_usage), md5(month), NULL) AS month_key
FROM (SELECT tier, month, md5(payload) AS digest FROM stage_movesets)
JOIN document_moves USING (digest)
