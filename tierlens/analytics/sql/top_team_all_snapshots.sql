SELECT tier, month, 1::BIGINT AS slot, pokemon_name, usage_pct FROM snapshot_leads
UNION ALL BY NAME
SELECT tier, month, 1 + row_number() OVER (PARTITION BY tier, month ORDER BY usage_rate DESC, teammate_name) AS slot,
       teammate_name AS pokemon_name, usage_rate AS co_occurrence_with_lead
FROM stage_teammates SEMI JOIN snapshot_leads USING (tier, month, pokemon_name)
QUALIFY slot <= 6
