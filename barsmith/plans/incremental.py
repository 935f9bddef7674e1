"""The incremental job: pending dates, scan, report, publish, commit.

Order matters for restarts. The report is published before the ledger is
appended, so a stop in between repeats the same dates on the next run
(at-least-once) and never loses a day. The run window is fixed as literal
dates before anything is written, because the ledger changes once the
append lands.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.dates import as_date, as_datetime
from barsmith.ledger import lock, store
from barsmith.ledger.window import backfill_window, commit_dates, extract_date
from barsmith.plans.report import daily_report
from barsmith.roles import SourceRoles, TargetRoles, report_schema
from barsmith.sinks.writers import check_format, publish_report, read_report
from barsmith.sources.bar_scan import scan_window


BarSource = DataFrame | Callable[[dt.date, dt.date], DataFrame]


@dataclass(frozen=True)
class RunSettings:
    """Settings of one incremental run.

    ``as_of`` is the last day to report (pass yesterday to skip an unfinished
    day) and ``run_time`` stamps the snapshot name and the ledger rows.
    """

    first_date: dt.date
    as_of: dt.date
    run_time: dt.datetime
    lookback_days: int = 1
    fmt: str = "parquet"
    src: SourceRoles = field(default_factory=SourceRoles)
    trg: TargetRoles = field(default_factory=TargetRoles)

    @staticmethod
    def of(first_date, as_of, run_time, lookback_days: int = 1, fmt: str = "parquet", **roles) -> "RunSettings":
        return RunSettings(as_date(first_date), as_date(as_of), as_datetime(run_time), lookback_days, fmt, **roles)


@dataclass
class RunOutcome:
    """What one run did."""

    extract_date: dt.date | None
    snapshot: str | None
    report_rows: int
    committed_dates: int


def publish_and_commit(
    spark: SparkSession,
    report: DataFrame,
    days: DataFrame,
    report_prefix: str,
    ledger_root: str,
    run_time: dt.datetime,
    fmt: str = "parquet",
    trg: TargetRoles = TargetRoles(),
    stop_before_commit: bool = False,
    ledger_checked: bool = False,
    lease: lock.Lease | None = None,
    on_published: Callable[[str | None], None] | None = None,
) -> tuple[str | None, int, int]:
    """Publish the report as a run-stamped snapshot, then append ``days``.

    An empty report writes no snapshot, yet its days are committed. A wrong
    format or a wrong ledger header raises before anything is written
    (``ledger_checked`` says the caller has just checked the header).
    ``stop_before_commit`` ends after publishing, as a crash there would;
    ``on_published`` is called with the snapshot before the commit.
    Returns (snapshot or None, report rows, ledger rows appended).
    """
    check_format(fmt)
    loc = store.current_location(spark, ledger_root)
    if loc is not None and not ledger_checked:
        store.check_headers(spark, loc)
    snapshot, rows = publish_report(spark, report, report_prefix, run_time, fmt, trg)
    if on_published is not None:
        on_published(snapshot)
    if stop_before_commit:
        return snapshot, rows, 0
    return snapshot, rows, store.append_ledger(spark, ledger_root, days, run_time, check=False, lease=lease)


def run_incremental(
    spark: SparkSession,
    bars: BarSource,
    ledger_root: str,
    report_prefix: str,
    settings: RunSettings,
    stop_before_commit: bool = False,
    lease: lock.Lease | None = None,
    on_published: Callable[[str | None], None] | None = None,
) -> RunOutcome:
    """One run of the job over ``bars``: a table whose rows carry their file's
    key, or a function that reads the files of a window of days.

    1. Read the ledger (header checked) and find the extract date.
    2. Scan the files filed under the look-back days through ``as_of``.
    3. Build the daily report and keep days from the extract date on.
    4. Publish the snapshot, then append the commit days to the ledger.

    With nothing pending, nothing is scanned, published or committed.
    """
    check_format(settings.fmt)
    ledger = store.read_ledger(spark, ledger_root)
    extract = extract_date(spark, ledger, settings.first_date, settings.as_of)
    if extract is None:
        return RunOutcome(None, None, 0, 0)
    window = backfill_window(spark, extract, settings.as_of, settings.lookback_days)
    first = extract - dt.timedelta(days=settings.lookback_days)
    scan = bars(first, settings.as_of) if callable(bars) else scan_window(bars, first, settings.as_of)
    report = daily_report(scan, extract, settings.src, settings.trg)
    snapshot, rows, committed = publish_and_commit(
        spark,
        report,
        commit_dates(window),
        report_prefix,
        ledger_root,
        settings.run_time,
        settings.fmt,
        settings.trg,
        stop_before_commit,
        ledger_checked=True,
        lease=lease,
        on_published=on_published,
    )
    return RunOutcome(extract, snapshot, rows, committed)


def snapshot_or_empty(spark: SparkSession, outcome: RunOutcome, settings: RunSettings) -> DataFrame:
    """The run's published report read back, or an empty report."""
    if outcome.snapshot is None:
        return spark.createDataFrame([], report_schema(settings.trg))
    return read_report(spark, outcome.snapshot, settings.fmt, settings.trg)


def run_exclusive(
    spark: SparkSession,
    bars: BarSource,
    ledger_root: str,
    report_prefix: str,
    settings: RunSettings,
    owner: str,
    valid_for: dt.timedelta = lock.VALID_FOR,
    on_published: Callable[[str | None], None] | None = None,
) -> RunOutcome:
    """``run_incremental`` under the ledger's lock.

    A run that overlaps another is refused with ``RunLockedError`` before it
    reads the ledger, so each pending date is committed once. The lock of a run
    that died or hangs is taken over once it is older than ``valid_for``; should
    that run wake up, its commit is refused with ``LockLostError``.
    """
    lease = lock.acquire(spark, ledger_root, owner, valid_for)
    try:
        return run_incremental(spark, bars, ledger_root, report_prefix, settings, lease=lease, on_published=on_published)
    finally:
        lock.release(spark, lease)
