"""Structured Streaming jobs over the late line feed."""
