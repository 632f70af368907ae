"""Structured Streaming jobs over monthly files landing in a folder."""
