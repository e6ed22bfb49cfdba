"""Jobs that evaluate and publish scores from external models."""
