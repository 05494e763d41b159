"""Structured Streaming jobs. Each can be stopped and restarted from the same location."""
