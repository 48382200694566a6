"""Incremental Structured Streaming jobs, each resuming from its own checkpoint."""
