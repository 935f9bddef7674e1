"""Composed jobs: the daily report, the incremental run and their variants."""
