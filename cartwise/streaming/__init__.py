"""Structured Streaming jobs over the basket line feed."""
