"""Jobs that load, validate, store and update the data."""
