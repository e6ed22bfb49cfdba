"""Jobs that ingest raw files into typed, validated tables."""
