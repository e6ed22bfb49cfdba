"""Exact decision trees that evaluate every candidate threshold and support arbitrary depth."""
