"""Structured Streaming jobs that incrementally update tables as scans and uploads arrive."""
