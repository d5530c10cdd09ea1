SELECT DISTINCT ON (move) lower(move_name) AS move, * RENAME (move_name AS catalog_move)
FROM dim_moves
ORDER BY move_id
