SELECT * EXCLUDE (age) FROM ability_loads
