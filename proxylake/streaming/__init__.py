"""Structured Streaming jobs that keep the archive, marts and alerts up to date."""
