WITH latest AS (SELECT * FROM stage_teammates QUALIFY month = max(month) OVER (PARTITION BY tier)),
scores AS (
    SELECT m.team_id, teammate_name, round(sum(usage_rate), 6) AS score
    FROM roster_members m
    JOIN latest e ON e.tier = m.tier AND lower(pokemon_name) = m.member AND usage_rate > 0
    ANTI JOIN roster_members own ON own.team_id = m.team_id AND own.member = lower(teammate_name)
    GROUP BY ALL
)
SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY score DESC, teammate_name) AS position, teammate_name,
       score
FROM scores
JOIN (SELECT team_id, 6 - count(*) AS free_slots FROM roster_members GROUP BY team_id) USING (team_id)
QUALIFY position <= free_slots
