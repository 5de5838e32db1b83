"""Structured Streaming jobs that keep tables up to date, with no limit on late-arriving data."""
