"""Bringing late corrections into a report that is already published.

A correction file can arrive after the ledger has committed its bars' day. Only
the instrument-days it touches are reported again, with the instrument's next
day, whose change is measured against the corrected close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.bars import kept_bars
from barsmith.operators.daily import stored_daily_ohlcv
from barsmith.plans.merge import finish_upserts, upsert_partitions
from barsmith.roles import SourceRoles, TargetRoles
from barsmith.streaming.daily import dependent_report_rows

ROLES = SourceRoles()
REPORT = TargetRoles()
KEYS = [REPORT.isin, REPORT.date]


def committed_days(ledger: DataFrame) -> DataFrame:
    """Each committed day and when it was committed last."""
    return ledger.groupBy(F.col("source_date").alias(REPORT.date)).agg(F.max("datetime_of_processing").alias("committed_at"))


def with_late_flag(bars: DataFrame, ledger: DataFrame) -> DataFrame:
    """Complete bars with ``late``: filed as a correction, for a committed day, and arrived after its commit."""
    carried = SourceRoles(tiebreak=(*ROLES.tiebreak, "arrived_at"))
    days = F.broadcast(committed_days(ledger))  # one row a calendar day
    late: Column = F.contains("source_key", F.lit("/corrections/")) & (F.col("arrived_at") > F.col("committed_at"))
    flagged = kept_bars(bars, carried).join(days, REPORT.date, "left")
    return flagged.withColumn("late", F.coalesce(late, F.lit(False)))


def corrected_rows(bars: DataFrame, ledger: DataFrame) -> DataFrame:
    """The report rows that late corrections change, with ``corrected``: whether the row's own day has one."""
    # Bars are aggregated before any join and only once, as the steps below read the days several times.
    daily = stored_daily_ohlcv(with_late_flag(bars, ledger), ROLES, REPORT, marks=["late"])
    keys = daily.where("late").select(*KEYS)
    rows = dependent_report_rows(daily.drop("late"), keys, REPORT)
    committed = rows.join(F.broadcast(committed_days(ledger).select(REPORT.date)), REPORT.date, "left_semi")
    return committed.join(keys.withColumn("corrected", F.lit(True)), KEYS, "left").select(*REPORT.columns, F.coalesce("corrected", F.lit(False)).alias("corrected"))


def rerun_corrections(spark: SparkSession, bars: DataFrame, ledger: DataFrame, report_path: str) -> int:
    """Update the report published at ``report_path`` (one folder a day) and return how many rows changed.

    A rerun that was stopped is finished first. Rows that are published as they
    should be are not written again, so another rerun changes nothing.
    """
    finish_upserts(spark, report_path, REPORT.date)
    names = [*REPORT.columns, "corrected"]
    published = spark.read.parquet(report_path).select(*names)
    due = corrected_rows(bars, ledger)
    same = [F.col(f"due.{name}").eqNullSafe(F.col(f"published.{name}")) for name in names]
    changed = due.alias("due").join(published.alias("published"), same, "left_anti").checkpoint()
    n = changed.count()
    if n:
        upsert_partitions(spark, changed, report_path, KEYS, REPORT.date)
    return n
