"""Streaming services that consume the booking message log, and the click stream join."""
