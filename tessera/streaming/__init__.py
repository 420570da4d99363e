"""Structured Streaming jobs over the landing log of delivered CSV lines."""
