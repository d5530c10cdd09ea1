SELECT *
FROM (
    SELECT defending_type, max(effectiveness) AS best_effectiveness
    FROM name_effectiveness
    WHERE member IN ('zorvanth', 'mirelquo', 'brask ollun', 'tavrenix', 'kelbrume', 'oshkarel')
    GROUP BY ALL
)
JOIN coverage_statuses USING (best_effectiveness)
ORDER BY best_effectiveness, defending_type
