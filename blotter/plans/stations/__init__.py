"""Police station jobs: distances, catchment areas and site selection."""
