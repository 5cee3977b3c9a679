"""Structured Streaming jobs that react to files landing in a folder."""
