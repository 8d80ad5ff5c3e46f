"""Structured Streaming jobs over the flight topic."""
