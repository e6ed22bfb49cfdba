"""Jobs on point sets and sparse matrices."""
