"""Structured Streaming jobs that incrementally update results as readings and files arrive."""
