"""Structured Streaming forms of the request jobs."""
