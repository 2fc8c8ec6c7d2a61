"""Structured Streaming versions of the arrivals loads."""
