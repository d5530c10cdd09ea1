"""Reports on usage, moves, teams, type coverage and the teammate network."""
