SELECT DISTINCT team_id, tier, lower(name) AS member
FROM (SELECT team_id, tier, unnest(members) AS name FROM team_rosters)
WHERE name IS NOT NULL
