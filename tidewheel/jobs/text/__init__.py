"""Streaming text processing jobs."""
