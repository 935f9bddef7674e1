"""Per instrument and day: open, close, low, high, volume and the previous close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.change import percent_change as percent_change_expr
from barsmith.functions.rounding import round_half_even
from barsmith.roles import PREV_CLOSE, SourceRoles, TargetRoles
from barsmith.session import checkpoint_root


def bar_order(src: SourceRoles) -> Column:
    """Total order of bars within a day: time text, then the tie-break columns."""
    return F.struct(*[F.col(c) for c in (src.time, *src.tiebreak)])


def daily_ohlcv(
    kept: DataFrame,
    src: SourceRoles = SourceRoles(),
    trg: TargetRoles = TargetRoles(),
    close_col: str | None = None,
) -> DataFrame:
    """One row per instrument and day over complete bars.

    The open is the start price of the first bar by ``(time, tiebreak)``, the
    close the start price of the last bar (``close_col`` picks another price
    column), low and high the extremes of the bar lows and highs, and the
    volume the sum over all bars, repeats included.

    A single grouped aggregate: Spark combines each task's rows per key before
    the shuffle, so only day-level rows cross the network and an instrument
    with most of the bars costs no more than the others.
    """
    order = bar_order(src)
    close_src = close_col or src.start_price
    return kept.groupBy(F.col(src.isin).alias(trg.isin), F.col(src.date).alias(trg.date)).agg(
        F.min_by(src.start_price, order).alias(trg.opening_price),
        F.max_by(close_src, order).alias(trg.closing_price),
        F.min(src.min_price).alias(trg.minimum_price),
        F.max(src.max_price).alias(trg.maximum_price),
        F.sum(src.traded_volume).cast("bigint").alias(trg.traded_volume),
    )


# A bar's minute and price as one number: the price in hundred-thousandths takes the lower bits.
PRICE_STEPS, PRICE_BITS = 100_000, 49
PRICE_MASK = (1 << PRICE_BITS) - 1


def _days_by_number(kept: DataFrame, src: SourceRoles, trg: TargetRoles, marks: Sequence[str] = ()) -> DataFrame:
    """Daily values from numbers alone, and ``settled``: whether open and close
    are certain, as all bars of the first minute have one price, and those of
    the last. Days with a time not like ``09:30``, or with a price that is not
    above zero, too large or has more than five decimals, are not settled."""
    time, price = F.col(src.time), F.col(src.start_price)
    usual = (F.translate(time, "0123456789", "0000000000") == "00:00") & (price > 0) & (price < 5e9)
    minute = F.concat(F.substring(time, 1, 2), F.substring(time, 4, 2)).try_cast("long") * F.lit(1 << PRICE_BITS)
    steps = F.rint(price * PRICE_STEPS)
    exact = usual & (steps / PRICE_STEPS == price)
    rows = kept.select(
        F.col(src.isin).alias(trg.isin),
        F.col(src.date).alias(trg.date),
        F.when(exact, minute + steps.try_cast("long")).alias("_up"),
        F.when(exact, minute + PRICE_MASK - steps.try_cast("long")).alias("_down"),
        F.col(src.min_price).alias("_low"),
        F.col(src.max_price).alias("_high"),
        F.col(src.traded_volume).alias("_volume"),
        *marks,
    )
    days = rows.groupBy(trg.isin, trg.date).agg(
        F.min("_up").alias("_first"),
        F.min("_down").alias("_first_down"),
        F.max("_up").alias("_last"),
        F.max("_down").alias("_last_down"),
        F.min("_low").alias(trg.minimum_price),
        F.max("_high").alias(trg.maximum_price),
        F.sum("_volume").cast("bigint").alias(trg.traded_volume),
        F.bool_and(F.col("_up").isNotNull()).alias("_usual"),
        *[F.bool_or(mark).alias(mark) for mark in marks],
    )
    first, first_down, last, last_down = (F.col(c).bitwiseAND(F.lit(PRICE_MASK)) for c in ("_first", "_first_down", "_last", "_last_down"))
    one_price = (first + first_down == PRICE_MASK) & (last + last_down == PRICE_MASK)
    return days.select(
        trg.isin,
        trg.date,
        (first / PRICE_STEPS).alias(trg.opening_price),
        (last / PRICE_STEPS).alias(trg.closing_price),
        trg.minimum_price,
        trg.maximum_price,
        trg.traded_volume,
        *marks,
        (F.col("_usual") & one_price).alias("settled"),
    )


def stored_daily_ohlcv(
    kept: DataFrame,
    src: SourceRoles = SourceRoles(),
    trg: TargetRoles = TargetRoles(),
    marks: Sequence[str] = (),
    max_unsettled: int = 100_000,
) -> DataFrame:
    """The rows of ``daily_ohlcv``, computed at once and stored as a checkpoint.
    The boolean columns ``marks`` are added, true where a bar of the day has them true.

    The order of bars ends in text, for which Spark sorts all bars of a task
    and spills what memory can't hold. Here all days are aggregated by numbers
    first, without a sort. Only the days whose open or close depends on the
    tie-break columns are read again and ordered by them. Should these be more
    than ``max_unsettled``, too many to send to every task, all days are.
    """
    checkpoint_root(kept.sparkSession)
    keys = [trg.isin, trg.date]
    days = _days_by_number(kept, src, trg, marks).checkpoint()
    settled, unsettled = days.where("settled").drop("settled"), days.where("not settled").select(*keys, *marks)
    n = unsettled.limit(max_unsettled + 1).count()
    if n == 0:
        return settled
    if n > max_unsettled:
        return daily_ohlcv(kept, src, trg).join(days.select(*keys, *marks), keys).checkpoint()
    tied = F.broadcast(unsettled.select(F.col(trg.isin).alias(src.isin), F.col(trg.date).alias(src.date)))
    ordered = daily_ohlcv(kept.join(tied, [src.isin, src.date], "left_semi"), src, trg)
    return settled.unionByName(ordered.join(F.broadcast(unsettled), keys).checkpoint())


def _attach_daily_price(
    kept: DataFrame, src: SourceRoles, trg: TargetRoles, name: str, pick
) -> DataFrame:
    keys = [src.isin, src.date]
    checkpoint_root(kept.sparkSession)
    day = kept.groupBy(*keys).agg(pick(F.col(src.start_price), bar_order(src)).alias(name)).checkpoint()
    out = [*src.tiebreak, src.isin, src.date, name]
    renamed = kept.join(day, keys, "inner").select(*out)
    return renamed.withColumnsRenamed({src.isin: trg.isin, src.date: trg.date})


def opening_price(kept: DataFrame, src: SourceRoles = SourceRoles(), trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Each complete bar with its instrument's opening price of the day.

    The day's open is aggregated first, checkpointed, and joined back on
    (instrument, day). With no aggregate between shuffle and join, the join's
    skew handling can split a hot instrument-day across tasks.
    """
    return _attach_daily_price(kept, src, trg, trg.opening_price, F.min_by)


def closing_price(kept: DataFrame, src: SourceRoles = SourceRoles(), trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Each complete bar with its instrument's closing price of the day: the
    start price (not end price) of the day's last bar."""
    return _attach_daily_price(kept, src, trg, trg.closing_price, F.max_by)


def previous_close(daily: DataFrame, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Add the close of the instrument's previous available day, whatever the
    calendar gap; null on its first day."""
    w = Window.partitionBy(trg.isin).orderBy(trg.date)
    return daily.withColumn(PREV_CLOSE, F.lag(trg.closing_price, 1).over(w))


def percent_change(with_prev: DataFrame, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Add the change of the close against the previous close, in percent."""
    return with_prev.withColumn(trg.change, percent_change_expr(trg.closing_price, PREV_CLOSE))


def round_measures(df: DataFrame, columns: Sequence[str], decimals: int = 2) -> DataFrame:
    """Round the given double columns half to even on ``x * 10**decimals``."""
    return df.withColumns({c: round_half_even(c, decimals) for c in columns})


def report_order(report: DataFrame, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Sort by instrument (binary text order) and then date, as published."""
    return report.orderBy(F.col(trg.isin).asc(), F.col(trg.date).asc())


def daily_vwap(kept: DataFrame, src: SourceRoles = SourceRoles(), trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Volume-weighted average of each bar's typical price ((low + high + end) / 3)
    per instrument and day, rounded like the report; null when the day's
    volume is zero. A plain hash aggregate, combined per task before the shuffle."""
    typical = (F.col(src.min_price) + F.col(src.max_price) + F.col(src.end_price)) / F.lit(3.0)
    agg = kept.groupBy(F.col(src.isin).alias(trg.isin), F.col(src.date).alias(trg.date)).agg(
        F.sum(typical * F.col(src.traded_volume)).alias("_pv"),
        F.sum(src.traded_volume).cast("bigint").alias(trg.traded_volume),
        F.count(F.lit(1)).alias("bars"),
    )
    vwap = round_half_even(F.try_divide(F.col("_pv"), F.col(trg.traded_volume)))
    return agg.select(trg.isin, trg.date, vwap.alias("vwap_eur"), trg.traded_volume, "bars")
