"""Structured Streaming versions of the cleaning and roll-up jobs."""
