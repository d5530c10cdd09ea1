SELECT * FROM intermediate_failures
