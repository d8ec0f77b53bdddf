"""Jobs that train a model and evaluate it on held-out data."""
