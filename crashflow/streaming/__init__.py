"""Structured Streaming jobs: the enrichment join, running counts and recent-party filtering of the log."""
