"""Restartable Structured Streaming jobs for warehouse loads and running aggregates."""
