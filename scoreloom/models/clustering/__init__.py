"""K-means, Ward and density-based clustering, and two-dimensional embedding."""
