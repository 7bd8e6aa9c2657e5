"""Shared column expressions for money, timestamps, text and business rules."""
