"""Structured Streaming jobs: landed-file and feed sources, per-interval counts, running and trending tags."""
