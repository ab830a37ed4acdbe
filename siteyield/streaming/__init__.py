"""Structured Streaming jobs that incrementally update stored results as new files arrive."""
