"""Batch jobs that take directory paths, update stored tables and are safe to retry."""
