"""Structured Streaming jobs and the change-envelope handling they run per micro-batch."""
