"""Structured Streaming jobs that keep notices, outboxes and status tables up to date."""
