WITH RECURSIVE grown AS (
    SELECT tier, month, [pokemon_name] AS members, NULL::VARCHAR AS linked_to, NULL::DOUBLE AS rate FROM snapshot_leads
    UNION ALL
    SELECT tier, month, list_append(members, teammate_name), pokemon_name, usage_rate
    FROM grown JOIN stage_teammates USING (tier, month)
    WHERE list_contains(members, pokemon_name) AND NOT list_contains(members, teammate_name)
    QUALIFY row_number() OVER (PARTITION BY tier, month
                               ORDER BY usage_rate DESC, teammate_name, list_position(members, pokemon_name)) = 1
        AND len(members) < 6
)
SELECT tier, month, len(members) AS slot, members[-1] AS pokemon_name, linked_to, rate AS co_occurrence_rate FROM grown
