SELECT * FROM teammate_pairs
