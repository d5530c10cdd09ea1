WITH pools AS (
    SELECT *, count(*) OVER (PARTITION BY pokemon_id) AS size FROM (SELECT DISTINCT pokemon_id, move_name FROM movepool)
)
SELECT a.pokemon_id AS pokemon_id_1, b.pokemon_id AS pokemon_id_2, count(*) AS shared_moves,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM pools a
JOIN pools b ON a.move_name = b.move_name AND a.pokemon_id < b.pokemon_id
GROUP BY a.pokemon_id, b.pokemon_id, a.size, b.size
HAVING similarity >= 0.8
