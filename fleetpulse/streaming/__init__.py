"""Structured Streaming versions of the collector and the refresh."""
