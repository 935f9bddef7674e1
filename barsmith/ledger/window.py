"""Which calendar days a run scans and commits, from the ledger's dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.dates import as_date


def calendar_days(spark: SparkSession, first: str | dt.date, last: str | dt.date, name: str = "day") -> DataFrame:
    """Every calendar day from ``first`` to ``last`` inclusive; none if first > last."""
    a, b = as_date(first), as_date(last)
    schema = T.StructType([T.StructField(name, T.DateType())])
    if a > b:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.explode(F.sequence(F.lit(a), F.lit(b))).alias(name))


def calendar_spine(spark: SparkSession, first_date: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """Days from the day before ``first_date`` to ``as_of``, weekends included:
    the days a first run scans. Empty when ``first_date`` is after ``as_of``."""
    first = as_date(first_date)
    if first > as_date(as_of):
        return calendar_days(spark, first, as_of)
    return calendar_days(spark, first - dt.timedelta(days=1), as_of)


def processed_dates(ledger: DataFrame) -> DataFrame:
    """Distinct dates the ledger marks as processed."""
    return ledger.select("source_date").where(F.col("source_date").isNotNull()).distinct()


def missing_dates(
    spark: SparkSession, ledger: DataFrame | None, first_date: str | dt.date, as_of: str | dt.date
) -> DataFrame:
    """Calendar days in [first_date, as_of] the ledger lacks."""
    days = calendar_days(spark, first_date, as_of, "source_date")
    if ledger is None:
        return days
    return days.join(processed_dates(ledger), "source_date", "left_anti")


def earliest_missing_date(missing: DataFrame) -> DataFrame:
    """One row: the least missing day, null when nothing is missing."""
    return missing.agg(F.min("source_date").alias("extract_date"))


def extract_date(
    spark: SparkSession, ledger: DataFrame | None, first_date: str | dt.date, as_of: str | dt.date
) -> dt.date | None:
    """The run's extract date: the earliest day it must report.

    With no ledger it is ``first_date`` (if not after ``as_of``); with a ledger
    the earliest missing day; None when nothing is pending. Only this one
    value returns to the driver, to fix the scan window as literal dates.
    """
    if ledger is None:
        first = as_date(first_date)
        return first if first <= as_date(as_of) else None
    return earliest_missing_date(missing_dates(spark, ledger, first_date, as_of)).first()["extract_date"]


def backfill_window(
    spark: SparkSession, extract: dt.date | None, as_of: str | dt.date, lookback_days: int = 1
) -> DataFrame:
    """Days a run scans: ``lookback_days`` before the extract date through
    ``as_of``, look-back days marked. Empty when nothing is pending."""
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("is_lookback", T.BooleanType())])
    if extract is None:
        return spark.createDataFrame([], schema)
    days = calendar_days(spark, extract - dt.timedelta(days=lookback_days), as_of)
    return days.withColumn("is_lookback", F.col("day") < F.lit(extract))


def commit_dates(window: DataFrame) -> DataFrame:
    """Days a run records as done: the scanned days without the look-back."""
    return window.where(~F.col("is_lookback")).select("day")


def gap_ranges(missing: DataFrame, day_col: str = "source_date") -> DataFrame:
    """Group missing days into maximal runs of consecutive calendar days.

    Days minus their rank is constant along a run. The ranking window has no
    partition key; its input is bounded by the calendar span, not the data.
    """
    rank = F.row_number().over(Window.orderBy(day_col))
    runs = missing.select(day_col, F.date_sub(F.col(day_col), rank).alias("run"))
    return runs.groupBy("run").agg(
        F.min(day_col).alias("gap_start"),
        F.max(day_col).alias("gap_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("run")


def rerun_history(ledger: DataFrame) -> DataFrame:
    """Dates committed more than once, how often, first and last time."""
    return (
        ledger.groupBy("source_date")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.min("datetime_of_processing").alias("first_processed"),
            F.max("datetime_of_processing").alias("last_processed"),
        )
        .where(F.col("commits") > 1)
    )
