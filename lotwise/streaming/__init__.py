"""Structured Streaming jobs that incrementally update the auction and site selection tables."""
