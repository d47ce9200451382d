"""Structured Streaming jobs that keep event-study tables current as runs land."""
