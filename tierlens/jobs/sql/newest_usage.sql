SELECT * FROM shred_usage SEMI JOIN newest_snapshots USING (tier, month)
