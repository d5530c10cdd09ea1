"""Models trained on usage, teammate edges and the catalog, and evaluated on held-out data."""
