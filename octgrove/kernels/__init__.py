"""NumPy kernels that run inside Spark tasks on groups of bounded size."""
