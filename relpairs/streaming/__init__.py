"""Structured Streaming jobs over the judgment revision feed."""
