"""Structured Streaming jobs over the append-only feedback log."""
