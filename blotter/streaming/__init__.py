"""Structured Streaming jobs over the report feed."""
