SELECT * EXCLUDE (age) FROM move_loads
