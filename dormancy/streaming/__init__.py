"""Structured Streaming jobs over the login log."""
