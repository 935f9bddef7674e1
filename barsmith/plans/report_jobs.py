"""Report and bar-analytics queries over the stored tables.

Each function takes the session and the folder holding the tables and
returns a DataFrame; the parameters are the report's standard settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.rounding import round_half_even
from barsmith.operators import approx, coverage, periods, quality, ranking
from barsmith.operators.arrivals import on_time_daily_ohlcv
from barsmith.operators.bars import drop_incomplete_rows, kept_bars, rename_columns, select_columns
from barsmith.operators.daily import (
    closing_price,
    daily_ohlcv,
    daily_vwap,
    opening_price,
    percent_change,
    previous_close,
    report_order,
)
from barsmith.plans.report import daily_report, unrounded_daily_report
from barsmith.roles import PREV_CLOSE, SourceRoles, TargetRoles
from barsmith.session import checkpoint_root, new_work_dir
from barsmith.sources.bar_scan import scan_date_range
from barsmith.sources.tables import price_bars, source_files

# First reported day of the standard report over the whole bar table.
REPORT_EXTRACT_DATE = "2024-03-04"
SRC = SourceRoles()
TRG = TargetRoles()


def daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report over every stored bar, from the standard extract date."""
    return daily_report(price_bars(spark, tables_dir), REPORT_EXTRACT_DATE)


def select_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with only the nine configured report columns, in order."""
    return select_columns(price_bars(spark, tables_dir), SRC.columns)


def drop_incomplete_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars complete in all nine report columns (no null, no NaN price)."""
    return drop_incomplete_rows(select_columns_job(spark, tables_dir), SRC.columns)


def rename_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete bars with low, high and volume under their report names."""
    mapping = {SRC.min_price: TRG.minimum_price, SRC.max_price: TRG.maximum_price, SRC.traded_volume: TRG.traded_volume}
    return rename_columns(drop_incomplete_rows_job(spark, tables_dir), mapping)


def drop_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unrounded daily table over all days, without the previous-close helper."""
    return unrounded_daily_report(price_bars(spark, tables_dir))


def trim_lookback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report from 2024-04-02 on; its first day still carries the change
    against the last earlier trading day."""
    return daily_report(price_bars(spark, tables_dir), "2024-04-02")


def report_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report sorted by instrument (binary text order), then date."""
    return report_order(daily_report_job(spark, tables_dir))


def daily_ohlcv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded daily open, close, low, high and volume per instrument and day."""
    return daily_ohlcv(kept_bars(price_bars(spark, tables_dir)))


def daily_vwap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted typical price per instrument and day over complete bars."""
    return daily_vwap(kept_bars(price_bars(spark, tables_dir)))


def opening_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete bar with its instrument's opening price of the day."""
    return opening_price(kept_bars(price_bars(spark, tables_dir)))


def closing_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete bar with its instrument's closing price of the day."""
    return closing_price(kept_bars(price_bars(spark, tables_dir)))


def previous_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument-day's close and the close of its previous available day."""
    return previous_close(daily_ohlcv_job(spark, tables_dir)).select(TRG.isin, TRG.date, TRG.closing_price, PREV_CLOSE)


def percent_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded change of each close against the previous close, in percent."""
    return percent_change(previous_close(daily_ohlcv_job(spark, tables_dir))).select(TRG.isin, TRG.date, TRG.change)


def round_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's four prices rounded half to even on x*100."""
    prices = [SRC.start_price, SRC.max_price, SRC.min_price, SRC.end_price]
    bars = price_bars(spark, tables_dir)
    return bars.select("source_key", "line_no", *[round_half_even(c).alias(c) for c in prices])


def scan_date_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the files filed under 2024-04-08 to 2024-04-12."""
    days = [dt.date(2024, 4, 8) + dt.timedelta(days=i) for i in range(5)]
    return scan_date_range(price_bars(spark, tables_dir), days)


def empty_input_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A weekend scan window finds no files; the report of it is empty but
    keeps the full schema."""
    scan = scan_date_range(price_bars(spark, tables_dir), ["2024-03-30", "2024-03-31"])
    return daily_report(scan, "2024-03-31")


def hourly_ohlcv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly open, close, low, high, volume and bar count per instrument and day."""
    return periods.hourly_ohlcv(kept_bars(price_bars(spark, tables_dir)))


def weekly_ohlcv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly values per instrument from the daily values, weeks starting Monday."""
    return periods.weekly_ohlcv(daily_ohlcv_job(spark, tables_dir))


def monthly_ohlcv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly values per instrument with the change against the previous month's close."""
    return periods.monthly_ohlcv(daily_ohlcv_job(spark, tables_dir))


def on_time_daily_ohlcv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily values from the bars whose files arrived by the next morning's run."""
    return on_time_daily_ohlcv(price_bars(spark, tables_dir))


def exact_duplicate_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines delivered more than once, with their number of copies."""
    return quality.exact_duplicate_bars(price_bars(spark, tables_dir))


def bar_quality_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, repeats, incomplete rows and rows dated outside its folder."""
    return quality.bar_quality_by_file(price_bars(spark, tables_dir))


def misfiled_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose own date differs from their file's date folder."""
    return quality.misfiled_bars(price_bars(spark, tables_dir))


def bar_validation_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing bars to a quarantine dataset, pass the rest on, and
    return the quarantine: one row per failing file line with its reasons."""
    path = new_work_dir(spark, "quarantine")
    quality.quarantine_bars(price_bars(spark, tables_dir), path)
    return spark.read.parquet(path).select("source_key", "line_no", "reasons").dropDuplicates(["source_key", "line_no"])


def late_file_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable source files that landed after the morning run following their folder date."""
    return quality.late_file_arrivals(source_files(spark, tables_dir))


def file_manifest_job(spark: SparkSession, tables_dir: str, prefix: str = "2024-04-1") -> DataFrame:
    """Every listed object whose key starts with ``prefix``, markers included."""
    listing = source_files(spark, tables_dir)
    return listing.where(F.col("source_key").startswith(prefix)).select("source_key", "size_bytes")


def instrument_day_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument: first and last day, days traded and calendar days missed between."""
    return coverage.instrument_day_coverage(price_bars(spark, tables_dir))


def forward_filled_closes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report is read three times (days, spans, closes), so it is
    checkpointed once into the cluster's checkpoint folder first."""
    checkpoint_root(spark)
    return coverage.forward_filled_closes(daily_report_job(spark, tables_dir).checkpoint())


def top_movers_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the five instruments with the largest absolute change."""
    return ranking.top_movers_per_day(daily_report_job(spark, tables_dir))


def top_volume_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten instruments with the highest traded volume."""
    return ranking.top_volume_per_day(daily_report_job(spark, tables_dir))


def approx_distinct_instruments_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct instruments per day (within a few percent)."""
    return approx.approx_distinct_instruments_per_day(price_bars(spark, tables_dir))


def approx_volume_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of per-bar volume per instrument."""
    return approx.approx_volume_quantiles(kept_bars(price_bars(spark, tables_dir)))


def approx_change_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 5th, 50th and 95th percentile of each day's changes."""
    return approx.approx_change_percentiles(daily_report_job(spark, tables_dir))
