"""Statistical models of emissions, each evaluated on held-out data."""
