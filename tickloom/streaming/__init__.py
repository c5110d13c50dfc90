"""Structured Streaming jobs that consume a live feed or replay a stored table as a stream."""
