"""Streaming jobs that consume scans and records while a harvest is running."""
