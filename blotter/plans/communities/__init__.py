"""Community-level jobs covering income, geometry and incidents."""
