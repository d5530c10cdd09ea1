SELECT * FROM stage_sets UNION ALL SELECT * FROM landed_sets
