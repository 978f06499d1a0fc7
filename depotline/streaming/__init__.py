"""Structured Streaming jobs that incrementally update stock, document numbers and snapshots."""
