"""Structured Streaming jobs over landed tables, with checkpoints and changelog sinks."""
