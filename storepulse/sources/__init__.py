"""Readers: stored tables, CSV exports and message topics, batch and streaming."""
