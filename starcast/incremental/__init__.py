"""Persisted ratings and models that are updated incrementally, one batch at a time."""
