SELECT * FROM stage_movesets
