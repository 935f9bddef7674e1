"""Percentage change of a price against a reference price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100``; null when previous is null or 0."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.try_divide(cur - prev, prev) * F.lit(100.0)
