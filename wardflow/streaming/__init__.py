"""Structured Streaming jobs: raw feeds read as streams of appended rows."""
