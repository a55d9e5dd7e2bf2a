"""Structured Streaming jobs: change topics to changelogs, stream joins and running counts."""
