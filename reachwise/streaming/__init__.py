"""Structured Streaming jobs over the feed of post measurements."""
