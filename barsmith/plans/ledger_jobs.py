"""Ledger and run-window queries over the stored ledger table.

The standard window runs from the first date 2024-03-01 to 2024-05-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.dates import format_date, format_processing_time
from barsmith.ledger import store, window
from barsmith.operators.arrivals import days_without_files, late_bars_after_commit
from barsmith.sources.tables import price_bars, processing_ledger

FIRST_DATE = dt.date(2024, 3, 1)
AS_OF = dt.date(2024, 5, 31)


def stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger rows, typed."""
    return store.parse_ledger(processing_ledger(spark, tables_dir))


def calendar_spine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a run without a ledger scans; the stored ledger does not change it."""
    return window.calendar_spine(spark, FIRST_DATE, AS_OF)


def processed_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dates the stored ledger marks as processed."""
    return window.processed_dates(stored_ledger(spark, tables_dir))


def missing_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days of the standard window the stored ledger lacks."""
    return window.missing_dates(spark, stored_ledger(spark, tables_dir), FIRST_DATE, AS_OF)


def earliest_missing_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard run's extract date: the earliest missing day."""
    return window.earliest_missing_date(missing_dates_job(spark, tables_dir))


def _extract(spark: SparkSession, tables_dir: str) -> dt.date | None:
    return window.extract_date(spark, stored_ledger(spark, tables_dir), FIRST_DATE, AS_OF)


def backfill_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the standard run scans, from the day before its extract date, look-back marked."""
    return window.backfill_window(spark, _extract(spark, tables_dir), AS_OF)


def commit_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the standard run commits: its scan window without the look-back day."""
    return window.commit_dates(backfill_window_job(spark, tables_dir))


def date_parse_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger text parsed to a date and a timestamp, and formatted back to text."""
    typed = stored_ledger(spark, tables_dir).withColumnRenamed("datetime_of_processing", "processed_at")
    return typed.select(
        "source_date",
        "processed_at",
        format_date("source_date").alias("source_date_text"),
        format_processing_time("processed_at").alias("processed_text"),
    )


def ledger_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows plus three new commit rows, duplicates kept."""
    days = window.calendar_days(spark, "2024-04-19", "2024-04-21")
    new = store.parse_ledger(store.stamped_rows(days, "2024-04-22 06:00:00"))
    return stored_ledger(spark, tables_dir).unionByName(new)


def ledger_gap_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unprocessed stretches of the standard window as date ranges."""
    return window.gap_ranges(missing_dates_job(spark, tables_dir))


def ledger_rerun_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates committed more than once, with how often and when."""
    return window.rerun_history(stored_ledger(spark, tables_dir))


def ledger_compaction_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per committed date with its latest processing time."""
    return store.compacted(stored_ledger(spark, tables_dir))


def late_bars_after_commit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed day, bars whose file arrived after the day's first commit."""
    return late_bars_after_commit(price_bars(spark, tables_dir), stored_ledger(spark, tables_dir))


def empty_committed_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the standard run commits although no bar file is filed under them."""
    return days_without_files(commit_dates_job(spark, tables_dir), price_bars(spark, tables_dir))
