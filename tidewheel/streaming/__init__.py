"""Restart-safe streaming writes to tables, with optional watermarks for late data."""
