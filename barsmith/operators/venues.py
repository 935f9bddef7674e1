"""Prices of one venue held against another's at the same minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.daily import bar_order
from barsmith.roles import SourceRoles


def latest_earlier_price(bars: DataFrame, other: DataFrame, src: SourceRoles = SourceRoles()) -> DataFrame:
    """Complete bars of one venue with ``other_price``: the start price of the
    other venue's latest bar of that instrument and day, at that minute or before.

    Returns isin, date, time, start price, ``bars`` (how many bars had these
    values) and the other price, null if the other venue had not traded yet.
    Both sides are first reduced to one row a minute and price, so a window over
    an instrument's day is bounded by its minutes, however many bars it has.
    """
    day = [src.isin, src.date]
    own = bars.groupBy(*day, src.time, src.start_price).agg(F.count(F.lit(1)).alias("bars"))
    minutes = other.groupBy(*day, src.time).agg(F.max_by(src.start_price, bar_order(src)).alias("other_price"))
    # At the same minute the other venue's row comes first, as it has no bars of its own.
    before = Window.partitionBy(*day).orderBy(F.col(src.time), F.col("bars").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    both = own.unionByName(minutes, allowMissingColumns=True)
    return both.withColumn("other_price", F.last("other_price", ignorenulls=True).over(before)).where(F.col("bars").isNotNull())


def price_differences(bars: DataFrame, other: DataFrame, src: SourceRoles = SourceRoles()) -> DataFrame:
    """Per instrument and day: bars with and without an earlier price of the
    other venue, and the mean and greatest difference from it in percent."""
    paired = latest_earlier_price(bars, other, src)
    paired = paired.withColumn("diff", F.abs(F.col(src.start_price) - F.col("other_price")) / F.col("other_price") * 100)
    matched = F.when(F.col("diff").isNotNull(), F.col("bars"))
    return paired.groupBy(src.isin, src.date).agg(
        F.coalesce(F.sum(matched), F.lit(0)).cast("bigint").alias("matched_bars"),
        F.sum(F.when(F.col("diff").isNull(), F.col("bars")).otherwise(0)).cast("bigint").alias("unmatched_bars"),
        F.try_divide(F.sum(F.col("diff") * F.col("bars")), F.sum(matched)).alias("mean_diff_pct"),
        F.max("diff").alias("max_diff_pct"),
    )
