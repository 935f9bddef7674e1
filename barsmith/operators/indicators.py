"""Trend and risk per instrument, over its own trading days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.change import percent_change
from barsmith.roles import TargetRoles


def trend_and_risk(daily: DataFrame, trg: TargetRoles = TargetRoles(), short: int = 5, long: int = 20) -> DataFrame:
    """Per instrument and day: mean close of the last ``short`` and ``long``
    days, the sample deviation of the last ``long`` percent changes, and how far
    the close is below the highest so far, in percent.

    An instrument's days are its own rows; a value that needs more days than it
    has is null, and so is a deviation over a missing change. Nothing is rounded.
    All windows share one partitioning of day-level rows.
    """
    days = Window.partitionBy(trg.isin).orderBy(trg.date)
    close = F.col(trg.closing_price)

    def last(n: int, value: Column, measure) -> Column:
        frame = days.rowsBetween(1 - n, 0)
        return F.when(F.count(value).over(frame) == n, measure(value).over(frame))

    highest = F.max(close).over(days.rowsBetween(Window.unboundedPreceding, 0))
    changed = daily.withColumn("change", percent_change(close, F.lag(close).over(days)))
    return changed.select(
        trg.isin,
        trg.date,
        close,
        last(short, close, F.avg).alias(f"average_{short}"),
        last(long, close, F.avg).alias(f"average_{long}"),
        last(long, F.col("change"), F.stddev_samp).alias(f"volatility_{long}"),
        F.when(highest > 0, (close - highest) / highest * 100).alias("drawdown_pct"),
    )
