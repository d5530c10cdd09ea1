SELECT tier, month, ingested_at, e.pokemon_name, teammate_name, max(usage_rate) AS co_occurrence_rate,
       max(source.usage_pct) AS pokemon_usage_pct, max(target.usage_pct) AS teammate_usage_pct
FROM raw_teammates e
JOIN raw_usage source USING (tier, month, ingested_at)
JOIN raw_usage target USING (tier, month, ingested_at)
WHERE source.pokemon_name = e.pokemon_name AND target.pokemon_name = teammate_name
GROUP BY ALL
