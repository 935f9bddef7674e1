"""The daily report: intraday bars to one row per instrument and day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from barsmith.operators.bars import drop_columns, kept_bars, trim_lookback
from barsmith.operators.daily import daily_ohlcv, percent_change, previous_close, round_measures
from barsmith.roles import PREV_CLOSE, SourceRoles, TargetRoles


def unrounded_daily_report(
    bars: DataFrame,
    src: SourceRoles = SourceRoles(),
    trg: TargetRoles = TargetRoles(),
    aggregate: Callable[[DataFrame, SourceRoles, TargetRoles], DataFrame] = daily_ohlcv,
) -> DataFrame:
    """Daily values with the change against the previous close, over all
    days, before rounding; the helper column is dropped."""
    daily = aggregate(kept_bars(bars, src), src, trg)
    changed = percent_change(previous_close(daily, trg), trg)
    return drop_columns(changed, [PREV_CLOSE]).select(*trg.columns)


def daily_report(
    bars: DataFrame,
    extract_date: str | dt.date,
    src: SourceRoles = SourceRoles(),
    trg: TargetRoles = TargetRoles(),
    aggregate: Callable[[DataFrame, SourceRoles, TargetRoles], DataFrame] = daily_ohlcv,
) -> DataFrame:
    """The published daily report.

    Steps: keep the nine source columns and drop incomplete bars; aggregate
    per instrument and day (open, close, low, high, volume); take the previous
    available day's close and the percentage change; round the five measures
    half to even to two decimals; keep days from ``extract_date`` on.

    Plan: scan, filter, partial aggregate, shuffle on (instrument, day), final
    aggregate, shuffle on instrument for the previous close, project, filter.
    Both shuffles carry day-level rows only. ``aggregate`` makes the daily values;
    ``stored_daily_ohlcv`` suits tables too large to sort.
    """
    report = unrounded_daily_report(bars, src, trg, aggregate)
    rounded = round_measures(report, [*trg.price_columns, trg.change])
    return trim_lookback(rounded, trg.date, extract_date)
