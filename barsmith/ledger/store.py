"""Ledger storage: a CSV dataset of ``source_date,datetime_of_processing``.

The ledger lives in generation folders ``<root>/v=<n>``; readers and
appenders use the highest generation. Compaction stages generation ``n+1``
and renames it into place, so a reader sees either the old rows or the
compacted rows, never a mix. Appends and compaction take the ledger's lock
(``lock``), so neither can lose the other's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.dates import as_datetime, format_date, parse_iso_date, parse_processing_time
from barsmith.roles import LEDGER_COLUMNS, LEDGER_SCHEMA
from barsmith.ledger import lock
from barsmith.sinks import storage

EXPECTED_HEADER = ",".join(LEDGER_COLUMNS)
_TEXT_SCHEMA = "source_date string, datetime_of_processing string"


class WrongLedgerError(Exception):
    """The ledger's header differs from ``source_date,datetime_of_processing``."""


def _generation(spark: SparkSession, root: str) -> int | None:
    gens = [int(n[2:]) for n in storage.list_names(spark, root) if n.startswith("v=") and n[2:].isdigit()]
    return max(gens) if gens else None


def current_location(spark: SparkSession, root: str) -> str | None:
    """Folder of the ledger's current generation, or None if there is no ledger."""
    gen = _generation(spark, root)
    return None if gen is None else f"{root}/v={gen:06d}"


def file_headers(spark: SparkSession, location: str) -> DataFrame:
    """The first line of every ledger file, one row per file."""
    files = spark.read.format("binaryFile").load(location)
    first = F.substring_index(F.decode(F.col("content"), "UTF-8"), "\n", 1)
    return files.select("path", F.regexp_replace(first, "\r$", "").alias("header"))


def check_headers(spark: SparkSession, location: str) -> None:
    """Raise ``WrongLedgerError`` unless every file heads its columns exactly
    ``source_date,datetime_of_processing``, in that order."""
    bad = file_headers(spark, location).where(F.col("header") != F.lit(EXPECTED_HEADER)).select("header").limit(1).collect()
    if bad:
        raise WrongLedgerError(f"ledger header {bad[0]['header']!r} differs from {EXPECTED_HEADER!r}")


def read_text(spark: SparkSession, location: str) -> DataFrame:
    """Ledger rows as text, header skipped."""
    return spark.read.schema(_TEXT_SCHEMA).option("header", "true").csv(location)


def parse_ledger(text: DataFrame) -> DataFrame:
    """Ledger text to typed rows: a date, and the processing time as
    ``timestamp_ntz`` (a bare date reads as midnight). Repeats are kept."""
    return text.select(
        parse_iso_date("source_date").alias("source_date"),
        parse_processing_time("datetime_of_processing").alias("datetime_of_processing"),
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A typed ledger with no rows."""
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """Typed ledger rows after the header check, or None if there is no ledger."""
    loc = current_location(spark, root)
    if loc is None:
        return None
    check_headers(spark, loc)
    return parse_ledger(read_text(spark, loc))


def stamped_rows(days: DataFrame, run_time: str | dt.datetime, day_col: str = "day") -> DataFrame:
    """Ledger text rows: each day stamped with one processing time."""
    stamp = as_datetime(run_time).strftime("%Y-%m-%d %H:%M:%S")
    return days.select(format_date(day_col).alias("source_date"), F.lit(stamp).alias("datetime_of_processing"))


def _write_text(rows: DataFrame, location: str, mode: str) -> None:
    # Commit rows are bounded by the run window's days, so one file suffices.
    rows.coalesce(1).write.mode(mode).option("header", "true").csv(location)


def append_ledger(
    spark: SparkSession,
    root: str,
    days: DataFrame,
    run_time: str | dt.datetime,
    day_col: str = "day",
    check: bool = True,
    lease: lock.Lease | None = None,
) -> int:
    """Stamp ``days`` with ``run_time`` and append them to the ledger, under
    the caller's ``lease`` or a lock of its own.

    Creates the ledger if absent; a wrong header raises before anything is
    written (``check=False`` skips the check for a caller that has just made
    it); no days writes nothing. Returns the number of rows appended.
    """
    loc = current_location(spark, root)
    if loc is not None and check:
        check_headers(spark, loc)
    rows = stamped_rows(days, run_time, day_col).persist()
    try:
        n = rows.count()
        if n == 0:
            return 0
        held = lease or lock.acquire(spark, root, "append")
        # The generation is read under the lock: a compaction may have come first.
        _write_text(rows, f"{held.staging}/v={_generation(spark, root) or 1:06d}", "overwrite")
        lock.commit(spark, held)
        return n
    finally:
        rows.unpersist()


def compacted(ledger: DataFrame) -> DataFrame:
    """One row per processed date with its latest processing time."""
    return ledger.groupBy("source_date").agg(F.max("datetime_of_processing").alias("datetime_of_processing"))


def compact_ledger(spark: SparkSession, root: str) -> int:
    """Replace the ledger atomically by one row per date with its latest
    processing time. The set of processed dates does not change; compacting
    twice gives the same rows. Returns the number of rows kept."""
    if _generation(spark, root) is None:
        return 0
    held = lock.acquire(spark, root, "compaction")
    try:
        rows = compacted(read_ledger(spark, root)).select(
            format_date("source_date").alias("source_date"),
            F.date_format("datetime_of_processing", "yyyy-MM-dd HH:mm:ss").alias("datetime_of_processing"),
        )
        generation = f"v={_generation(spark, root) + 1:06d}"
        rows.write.option("header", "true").csv(f"{held.staging}/{generation}")
        lock.commit(spark, held)
    finally:
        lock.release(spark, held)
    return read_text(spark, f"{root}/{generation}").count()


def seed_ledger(spark: SparkSession, root: str, text_rows: DataFrame) -> None:
    """Create a new ledger holding the given text rows (source_date and
    datetime_of_processing as written). Fails if a ledger exists."""
    if current_location(spark, root) is not None:
        raise FileExistsError(f"a ledger already exists at {root}")
    _write_text(text_rows.select(*LEDGER_COLUMNS), f"{root}/v={1:06d}", "errorifexists")
