SELECT * EXCLUDE (age) FROM type_loads
