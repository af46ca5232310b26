"""Structured Streaming jobs over landing folders of the input tables."""
