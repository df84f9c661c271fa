"""Structured Streaming jobs over rating files, rating events and requests."""
