"""Sinks: guarded report writes, run-stamped snapshots and partitioned datasets."""
