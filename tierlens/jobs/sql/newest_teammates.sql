SELECT * FROM shred_teammates SEMI JOIN newest_snapshots USING (tier, month) WHERE usage_rate IS NOT NULL
