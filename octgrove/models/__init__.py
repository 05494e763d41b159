"""Machine learning models for point clouds and trajectories."""
