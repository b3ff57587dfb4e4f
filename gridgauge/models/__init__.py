"""Statistical models of outages and weather, each evaluated on held-out data."""
