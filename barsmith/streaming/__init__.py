"""Structured Streaming versions of the daily values and the report."""
