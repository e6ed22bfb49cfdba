"""Jobs that analyse the health survey."""
