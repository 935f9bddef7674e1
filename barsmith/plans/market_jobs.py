"""Queries that compare and sum up instruments over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.dates import parse_iso_date
from barsmith.operators.bars import kept_bars
from barsmith.operators.daily import daily_ohlcv
from barsmith.operators.indicators import trend_and_risk
from barsmith.operators.instruments import clean_isin, most_frequent
from barsmith.operators.venues import price_differences
from barsmith.plans.csv_jobs import csv_scan_job
from barsmith.plans.report import daily_report
from barsmith.plans.report_jobs import REPORT_EXTRACT_DATE
from barsmith.roles import SourceRoles, TargetRoles
from barsmith.sources.tables import price_bars

SRC = SourceRoles()
TRG = TargetRoles()
NAMES = ["SecurityDesc", "SecurityType", "Currency"]


def venue_price_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the second venue's prices are from the main venue's latest price at that minute."""
    main, second = (kept_bars(bars).where(F.col(SRC.start_price) > 0) for bars in (price_bars(spark, tables_dir), csv_scan_job(spark, tables_dir)))
    return price_differences(second, main)


def trend_and_risk_indicators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average closes, volatility and drawdown of each instrument on each of its days."""
    return trend_and_risk(daily_ohlcv(kept_bars(price_bars(spark, tables_dir))))


def named_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report with all spellings of an ISIN as one instrument, and its usual name, type and currency."""
    bars = price_bars(spark, tables_dir).withColumn(SRC.isin, clean_isin(F.col(SRC.isin)))
    report = daily_report(bars, REPORT_EXTRACT_DATE)
    named = report.join(most_frequent(bars.where(F.col(SRC.isin).isNotNull()), SRC.isin, NAMES), SRC.isin)
    return named.select(TRG.isin, TRG.date, *NAMES, *[c for c in TRG.columns if c not in (TRG.isin, TRG.date)])
