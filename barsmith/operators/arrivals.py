"""When bar files arrived relative to the daily run and the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.dates import parse_iso_date
from barsmith.operators.bars import is_complete
from barsmith.operators.daily import bar_order
from barsmith.roles import SourceRoles, TargetRoles


def run_deadline(day: Column, run_hour: int = 6) -> Column:
    """The morning run after ``day``: ``day + 1`` at ``run_hour``:00:00."""
    nxt = F.date_add(day, 1)
    return F.make_timestamp_ntz(F.year(nxt), F.month(nxt), F.dayofmonth(nxt), F.lit(run_hour), F.lit(0), F.lit(0))


def on_time_daily_ohlcv(
    bars: DataFrame, src: SourceRoles = SourceRoles(), trg: TargetRoles = TargetRoles(), run_hour: int = 6
) -> DataFrame:
    """Daily values from only the bars whose file arrived by the next
    morning's run, plus ``late_rows``: that instrument-day's rows that came
    later. One grouped aggregate; late or incomplete bars are masked out of
    the measures rather than filtered, so the late count comes from the same
    pass."""
    day = parse_iso_date(src.date)
    on_time = F.coalesce(F.col("arrived_at") <= run_deadline(day, run_hour), F.lit(False))
    ok = on_time & is_complete(bars, src.columns)
    # The aggregate sorts its rows, so they hold only what it needs, and late or incomplete ones no texts.
    measured = dict.fromkeys([src.start_price, src.min_price, src.max_price, src.traded_volume, src.time, *src.tiebreak])
    rows = bars.where(F.col(src.isin).isNotNull() & day.isNotNull()).select(
        F.col(src.isin).alias("_isin"), day.alias("_day"), on_time.alias("_on_time"), ok.alias("_ok"), *measured
    )
    rows = rows.select("_isin", "_day", "_on_time", "_ok", *[F.when(F.col("_ok"), F.col(c)).alias(c) for c in measured])
    order = F.when(F.col("_ok"), bar_order(src))
    grouped = (
        rows.groupBy(F.col("_isin").alias(trg.isin), F.col("_day").alias(trg.date))
        .agg(
            F.min_by(src.start_price, order).alias(trg.opening_price),
            F.max_by(src.start_price, order).alias(trg.closing_price),
            F.min(src.min_price).alias(trg.minimum_price),
            F.max(src.max_price).alias(trg.maximum_price),
            F.sum(src.traded_volume).cast("bigint").alias(trg.traded_volume),
            F.sum((~F.col("_on_time")).cast("long")).alias("late_rows"),
            F.max("_ok").alias("_any_ok"),
        )
    )
    return grouped.where(F.col("_any_ok")).drop("_any_ok")


def first_commit_times(ledger: DataFrame) -> DataFrame:
    """Per committed day, the earliest processing time the ledger records."""
    return ledger.groupBy("source_date").agg(F.min("datetime_of_processing").alias("committed_at"))


def late_bars_after_commit(bars: DataFrame, ledger: DataFrame, src: SourceRoles = SourceRoles()) -> DataFrame:
    """Per committed day, bars whose file arrived after the day was first
    committed, so the report published then missed them: distinct files and
    rows, repeats counted.

    The per-day commit table has at most one row per calendar day, a bound
    independent of the bar volume, so it is broadcast and the bars are never
    shuffled for the join.
    """
    commits = F.broadcast(first_commit_times(ledger).withColumnRenamed("source_date", "Date"))
    dated = bars.select(parse_iso_date(src.date).alias("Date"), "source_key", "arrived_at")
    late = dated.join(commits, "Date").where(F.col("arrived_at") > F.col("committed_at"))
    return late.groupBy("Date").agg(
        F.first("committed_at").alias("committed_at"),
        F.countDistinct("source_key").alias("late_files"),
        F.count(F.lit(1)).alias("late_rows"),
    )


def days_without_files(days: DataFrame, bars: DataFrame, key_col: str = "source_key") -> DataFrame:
    """Of ``days``, those no file is filed under, with the weekday's name."""
    filed = bars.select(parse_iso_date(F.substring(F.col(key_col), 1, 10)).alias("day")).distinct()
    return days.join(filed, "day", "left_anti").select("day", F.date_format("day", "EEEE").alias("weekday"))
