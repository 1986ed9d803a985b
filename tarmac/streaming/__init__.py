"""Structured Streaming versions of the totals, ranking and quarantine jobs."""
