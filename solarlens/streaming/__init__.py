"""Restartable Structured Streaming loggers over landed payloads."""
