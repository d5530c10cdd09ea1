SELECT * EXCLUDE (age) FROM pokemon_loads
