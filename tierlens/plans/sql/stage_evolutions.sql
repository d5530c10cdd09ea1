SELECT * EXCLUDE (age) FROM evolution_loads
