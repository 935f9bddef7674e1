"""Publishing queries and first runs, each in a new work location."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.ledger import store
from barsmith.ledger.window import calendar_days
from barsmith.plans.incremental import RunSettings, publish_and_commit, run_incremental, snapshot_or_empty
from barsmith.plans.report_jobs import daily_report_job
from barsmith.session import new_work_dir
from barsmith.sinks import storage
from barsmith.sinks.writers import publish_snapshot, read_report
from barsmith.sources.tables import price_bars


def publish_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report at two run times; a third publish under an existing
    name fails and changes nothing. Returns each snapshot with its row count."""
    root = new_work_dir(spark, "snapshots")
    prefix = f"{root}/report1/daily_report1_"
    # One report, published twice: persisted so it is computed once.
    report = daily_report_job(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for run_time in ("2024-06-01 06:00:00", "2024-06-02 06:00:00"):
            publish_snapshot(spark, report, prefix, run_time, "parquet")
        try:
            publish_snapshot(spark, report, prefix, "2024-06-01 06:00:00", "parquet")
        except FileExistsError:
            pass
    finally:
        report.unpersist()
    counts = None
    for name in storage.list_names(spark, f"{root}/report1"):
        part = read_report(spark, f"{root}/report1/{name}").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(name).alias("snapshot"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def publish_and_commit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report, then commit 2024-03-04 to 2024-05-31 into an
    empty ledger location; returns the ledger afterwards."""
    root = new_work_dir(spark, "publish")
    days = calendar_days(spark, "2024-03-04", "2024-05-31")
    publish_and_commit(
        spark,
        daily_report_job(spark, tables_dir),
        days,
        f"{root}/report1/daily_report1_",
        f"{root}/ledger",
        dt.datetime(2024, 6, 1, 6, 0, 0),
    )
    return store.read_ledger(spark, f"{root}/ledger")


def _first_run(spark: SparkSession, tables_dir: str, lookback_days: int) -> DataFrame:
    root = new_work_dir(spark, "first-run")
    settings = RunSettings.of("2024-05-20", "2024-05-31", "2024-06-01 06:00:00", lookback_days)
    outcome = run_incremental(spark, price_bars(spark, tables_dir), f"{root}/ledger", f"{root}/report1/daily_report1_", settings)
    return snapshot_or_empty(spark, outcome, settings)


def first_run_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run with no ledger from 2024-05-20: reports every day to 2024-05-31
    and creates the ledger after the report is published."""
    return _first_run(spark, tables_dir, 1)


def first_run_lookback3_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the first run, with three look-back days so a Monday start takes its
    change from the previous Friday."""
    return _first_run(spark, tables_dir, 3)
