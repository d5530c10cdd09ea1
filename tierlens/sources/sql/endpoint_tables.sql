SELECT *
FROM (VALUES ('pokemon', 'raw_pokemon'), ('move', 'raw_moves'), ('type', 'raw_types'), ('ability', 'raw_abilities'),
             ('evolution-chain', 'raw_evolutions')) AS routes (endpoint, raw_table)
