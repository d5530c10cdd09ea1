SELECT *
FROM (
    SELECT tier, month, defending_type, max(effectiveness) AS best_effectiveness
    FROM top_team_all_snapshots JOIN name_effectiveness ON member = lower(pokemon_name)
    GROUP BY ALL
)
JOIN coverage_statuses USING (best_effectiveness)
