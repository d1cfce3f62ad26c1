"""Structured Streaming jobs over the response and run-event tables."""
