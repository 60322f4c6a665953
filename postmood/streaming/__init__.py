"""Structured Streaming jobs: live and topic sentiment, windows, running totals, dedupe."""
