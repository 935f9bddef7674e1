"""Rounding of report measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, decimals: int = 2) -> Column:
    """Round the double ``x * 10**decimals`` to the nearest integer, halves to
    even, then scale back; negative zero becomes zero and null stays null.

    This is not Spark's ``round`` or ``bround``: both round the decimal value
    of ``x``, while the report rounds the binary product, so 1.015 gives 1.01
    and 0.545 gives 0.55.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**decimals)
    r = F.rint(c * F.lit(scale)) / F.lit(scale)
    return F.when(r == 0.0, F.lit(0.0)).otherwise(r)
