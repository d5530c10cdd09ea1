SELECT coalesce(outcome, 'total') AS outcome, count(*) AS snapshots, sum(COLUMNS('(.*_rows)'))::BIGINT AS "\1"
FROM snapshot_backfill
GROUP BY ROLLUP (snapshot_backfill.outcome)
HAVING count(*) > 0
