"""Approximate statistics with bounded memory per group.

Each estimate is a mergeable sketch: tasks build partial sketches of their
rows and only the sketches are shuffled, so a group holding a third of all
rows is summarised like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.dates import parse_iso_date
from barsmith.roles import SourceRoles, TargetRoles

# Rank error of the quantile sketch is 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_instruments_per_day(bars: DataFrame, src: SourceRoles = SourceRoles(), rsd: float = 0.01) -> DataFrame:
    """Estimated distinct instruments with a row on each day (HyperLogLog++)."""
    return (
        bars.select(parse_iso_date(src.date).alias("Date"), F.col(src.isin))
        .where(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(F.approx_count_distinct(src.isin, rsd).cast("bigint").alias("instruments"))
    )


def approx_volume_quantiles(kept: DataFrame, src: SourceRoles = SourceRoles()) -> DataFrame:
    """Median, 90th and 99th percentile of per-bar volume for each instrument."""
    q = F.percentile_approx(src.traded_volume, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return kept.groupBy(F.col(src.isin).alias("ISIN")).agg(q.alias("q")).select(
        "ISIN",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_change_percentiles(report: DataFrame, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """5th, 50th and 95th percentile of the day's changes across instruments."""
    q = F.percentile_approx(trg.change, [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        report.where(F.col(trg.change).isNotNull())
        .groupBy(F.col(trg.date).alias("Date"))
        .agg(q.alias("q"))
        .select("Date", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )
