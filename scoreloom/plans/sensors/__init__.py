"""Jobs that analyse motion sensor windows."""
