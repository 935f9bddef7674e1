"""Queries over the second venue's raw CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.dates import parse_iso_date
from barsmith.operators.quality import file_load_reconciliation
from barsmith.plans.ingest import ingest_csv_lines, ingested_bars
from barsmith.plans.report import daily_report
from barsmith.plans.report_jobs import REPORT_EXTRACT_DATE
from barsmith.roles import SourceRoles
from barsmith.session import new_work_dir
from barsmith.sources import csv_lines
from barsmith.sources.tables import bar_file_lines, price_bars, source_files

SRC = SourceRoles()


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars parsed from every raw CSV file of the second venue."""
    return csv_lines.csv_scan(bar_file_lines(spark, tables_dir))


def union_files_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw CSV data line stacked by header name, values as text."""
    return csv_lines.union_files_by_name(bar_file_lines(spark, tables_dir))


def csv_header_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw file's separator, column count, missing report columns and extra columns."""
    return csv_lines.header_profile(bar_file_lines(spark, tables_dir))


def csv_skip_empty_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that add no bars: header only, or every field null."""
    return csv_lines.empty_files(bar_file_lines(spark, tables_dir))


def csv_malformed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected lines as their own quarantine dataset and read it back."""
    path = new_work_dir(spark, "csv-quarantine")
    csv_lines.malformed_lines(bar_file_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def csv_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report over the bars parsed from raw CSV text."""
    return daily_report(csv_scan_job(spark, tables_dir), REPORT_EXTRACT_DATE)


def combined_venue_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report over both venues: an instrument trading on both gets one
    row per day combining all its bars; time ties break by file and line."""
    cols = [*SRC.columns, "source_key", "line_no"]
    main = price_bars(spark, tables_dir).select(*cols).withColumn(SRC.date, parse_iso_date(SRC.date))
    second = csv_scan_job(spark, tables_dir).select(*cols)
    return daily_report(main.unionByName(second), REPORT_EXTRACT_DATE)


def csv_ingest_to_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every file twice into a new table; the second pass finds every
    file already recorded and adds nothing."""
    root = new_work_dir(spark, "ingest")
    lines = bar_file_lines(spark, tables_dir)
    ingest_csv_lines(spark, lines, root)
    ingest_csv_lines(spark, lines, root)
    return ingested_bars(spark, root)


def file_load_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored files gave rows, which gave none, and which are not listed."""
    return file_load_reconciliation(source_files(spark, tables_dir), price_bars(spark, tables_dir), bar_file_lines(spark, tables_dir))
