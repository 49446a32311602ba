"""Structured Streaming jobs: RSS items and chunk vectors appended as they land."""
