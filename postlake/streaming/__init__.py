"""Structured Streaming jobs. Each can be stopped at any point and restarted without losing or duplicating rows."""
