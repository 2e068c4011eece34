"""Structured Streaming jobs over the event and analytics topics."""
