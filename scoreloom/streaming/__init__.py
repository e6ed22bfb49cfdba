"""Structured Streaming jobs that incrementally update scores, features and metrics."""
