"""Structured Streaming jobs that keep current state and the board up to date."""
