"""Structured Streaming jobs over entity delivery streams."""
