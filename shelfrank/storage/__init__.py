"""Storage for job results: versioned output folders and shared scratch space."""
