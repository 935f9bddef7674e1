"""Hourly, weekly and monthly rollups of bars and daily values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.change import percent_change
from barsmith.functions.rounding import round_half_even
from barsmith.operators.daily import bar_order
from barsmith.roles import SourceRoles, TargetRoles


def hourly_ohlcv(kept: DataFrame, src: SourceRoles = SourceRoles()) -> DataFrame:
    """One row per instrument, day and clock hour with at least one complete bar.

    ``hour`` is the integer of the time's first two characters; open and close
    follow the daily rules within the hour; ``bars`` counts rows, repeats
    included. Values are unrounded.
    """
    order = bar_order(src)
    hour = F.substring(F.col(src.time), 1, 2).try_cast("int")
    return kept.groupBy(
        F.col(src.isin).alias("ISIN"), F.col(src.date).alias("Date"), hour.alias("hour")
    ).agg(
        F.min_by(src.start_price, order).alias("open"),
        F.max_by(src.start_price, order).alias("close"),
        F.min(src.min_price).alias("low"),
        F.max(src.max_price).alias("high"),
        F.sum(src.traded_volume).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def _period_rollup(daily: DataFrame, period_start, period_name: str, trg: TargetRoles) -> DataFrame:
    return daily.groupBy(F.col(trg.isin).alias("ISIN"), period_start.alias(period_name)).agg(
        F.min_by(trg.opening_price, trg.date).alias("open"),
        F.max_by(trg.closing_price, trg.date).alias("close"),
        F.min(trg.minimum_price).alias("low"),
        F.max(trg.maximum_price).alias("high"),
        F.sum(trg.traded_volume).cast("bigint").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("trading_days"),
    )


def _round_prices(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.withColumns({c: round_half_even(c) for c in ("open", "close", "low", "high", *extra)})


def weekly_ohlcv(daily: DataFrame, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Weekly values per instrument from unrounded daily values.

    ``week_start`` is the Monday of the week; the open is the earliest day's
    open, the close the latest day's close; prices are rounded at the end.
    """
    weekly = _period_rollup(daily, F.trunc(F.col(trg.date), "week"), "week_start", trg)
    return _round_prices(weekly)


def monthly_ohlcv(daily: DataFrame, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Monthly values per instrument plus the change of the month's close
    against the instrument's previous month's close (null if none or zero)."""
    monthly = _period_rollup(daily, F.trunc(F.col(trg.date), "month"), "month_start", trg)
    prev = F.lag("close", 1).over(Window.partitionBy("ISIN").orderBy("month_start"))
    with_change = monthly.withColumn("change_prev_month_pct", percent_change(F.col("close"), prev))
    return _round_prices(with_change, ("change_prev_month_pct",))
