"""Upserting keyed rows into a Parquet table with one folder per partition value.

Replacing a folder means deleting it before the new one is in place. So that a
stop in between loses nothing, the new rows are first stored beside the table,
in ``_upserts/<number>/rows``, and marked ready. Until they are marked done, the
next upsert applies them again before it does anything else. A table has one
writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.dates import timestamp_ntz_literal
from barsmith.session import checkpoint_root
from barsmith.sinks import storage


def stage_upsert(spark: SparkSession, updates: DataFrame, table_path: str, keys: Sequence[str], partition_col: str) -> str | None:
    """Store the new content of every partition that ``updates`` touches and
    mark it ready. Returns its folder, or None if there are no updates.

    Only the touched partitions are read: their values, few as days are, become
    literals that prune the scan.
    """
    checkpoint_root(spark)
    updates = updates.checkpoint()
    touched = [row[0] for row in updates.select(partition_col).distinct().collect()]
    if not touched:
        return None
    merged = updates
    if any("=" in name for name in storage.list_names(spark, table_path)):
        stored = spark.read.parquet(table_path)
        days = F.col(partition_col)
        wanted = days.isin([value for value in touched if value is not None])
        current = stored.where(wanted | days.isNull() if None in touched else wanted)
        merged = current.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates.select(*current.columns))
    numbers = [int(n) for n in storage.list_names(spark, f"{table_path}/_upserts") if n.isdigit()]
    folder = f"{table_path}/_upserts/{max(numbers, default=0) + 1:06d}"
    merged.write.parquet(f"{folder}/rows")
    storage.create_exclusive(spark, f"{folder}/ready", "")
    return folder


def finish_upserts(spark: SparkSession, table_path: str, partition_col: str) -> int:
    """Apply every upsert that is ready and not done, oldest first; returns how many there were.

    Each replaces its partitions as a whole, so applying one again is harmless.
    """
    finished = 0
    for name in storage.list_names(spark, f"{table_path}/_upserts"):
        folder = f"{table_path}/_upserts/{name}"
        state = storage.list_names(spark, folder)
        if "ready" not in state or "done" in state:
            continue
        replace_partitions(spark.read.parquet(f"{folder}/rows"), table_path, partition_col)
        storage.create_exclusive(spark, f"{folder}/done", "")
        finished += 1
    return finished


def replace_partitions(rows: DataFrame, table_path: str, partition_col: str) -> None:
    """Write ``rows`` in place of the partitions they belong to; others stay."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(table_path)


def upsert_partitions(spark: SparkSession, updates: DataFrame, table_path: str, keys: Sequence[str], partition_col: str) -> None:
    """Merge ``updates`` into the table: a row with a key already present
    replaces it, other rows of the table stay, new keys are inserted.

    Finishes an upsert that was stopped first. Merging the same updates again
    leaves the table unchanged; an empty update writes nothing, and a folder
    without data counts as no table.
    """
    finish_upserts(spark, table_path, partition_col)
    staged = stage_upsert(spark, updates, table_path, keys, partition_col)
    if staged is not None:
        finish_upserts(spark, table_path, partition_col)
        storage.delete_own(spark, f"{staged}/ready")  # first, or half of the rows could seem ready
        storage.delete_own(spark, staged)


def merge_report_load(
    spark: SparkSession,
    table_path: str,
    report: DataFrame,
    loaded_at: str | dt.datetime,
    keys: Sequence[str] = ("ISIN", "Date"),
    date_col: str = "Date",
) -> None:
    """Merge one report load into the cumulative report table, stamping its
    rows with ``loaded_at``; the newer load's row replaces an older one."""
    updates = report.withColumn("loaded_at", timestamp_ntz_literal(loaded_at))
    upsert_partitions(spark, updates, table_path, keys, date_col)
