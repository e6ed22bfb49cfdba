"""General-purpose jobs that run on any table."""
