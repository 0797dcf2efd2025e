"""Structured Streaming jobs over a play feed arriving as files."""
