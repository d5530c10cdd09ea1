"""General-purpose DataFrame operators with no game-specific logic."""
