"""Jobs that detect incident hotspots."""
