SELECT * EXCLUDE (tier, month) FROM top_team_all_snapshots WHERE tier = 'gen9ou' AND month = '2026-03' ORDER BY slot
