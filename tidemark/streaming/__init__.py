"""Triggered Structured Streaming jobs: the change-feed view, incremental customer
history and clean orders as they land."""
