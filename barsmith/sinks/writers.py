"""Writing reports: format guard, CSV and Parquet sinks, snapshots, partitions."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsmith.functions.dates import SNAPSHOT_FORMAT, as_datetime
from barsmith.operators.daily import report_order
from barsmith.roles import PUBLISHED_CHANGE_NAME, TargetRoles, report_schema
from barsmith.sinks import storage

# Formats a report may be published in.
SUPPORTED_FORMATS = ("csv", "parquet")


class WrongFormatError(ValueError):
    """A table was to be written in a format other than csv or parquet."""


# Options that make Spark's CSV writer keep text as it is: quote with '"',
# double a quote inside a quoted field, never trim spaces, null as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def published(report: DataFrame, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """The report under its published column names."""
    if trg.change in report.columns:
        return report.withColumnRenamed(trg.change, PUBLISHED_CHANGE_NAME)
    return report


def _write(df: DataFrame, path: str, fmt: str, mode: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def check_format(fmt: str) -> None:
    """Raise ``WrongFormatError`` unless ``fmt`` is csv or parquet."""
    if fmt not in SUPPORTED_FORMATS:
        raise WrongFormatError(f"unsupported format {fmt!r}; expected one of {SUPPORTED_FORMATS}")


def write_if_rows(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> int:
    """Write ``df`` only if it has rows, and only as csv or parquet; returns
    the number of rows written (0 when nothing was written).

    Emptiness is checked first, so an empty table is never written and never
    refused for its format. The table is persisted and counted once; the
    write then reads the persisted rows instead of recomputing them.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = df.count()
        if rows == 0:
            return 0
        check_format(fmt)
        _write(df, path, fmt, mode)
        return rows
    finally:
        df.unpersist()


def guarded_write(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> bool:
    """Write ``df`` only if it has rows, and only as csv or parquet; returns
    whether a dataset was written (see ``write_if_rows``)."""
    return write_if_rows(df, path, fmt, mode) > 0


def csv_sink(report: DataFrame, path: str, trg: TargetRoles = TargetRoles()) -> None:
    """Replace ``path`` with the report as headered CSV, no index column."""
    _write(published(report, trg), path, "csv", "overwrite")


def parquet_sink(report: DataFrame, path: str, trg: TargetRoles = TargetRoles()) -> None:
    """Replace ``path`` with the report as Parquet, no index column."""
    _write(published(report, trg), path, "parquet", "overwrite")


def snapshot_target(prefix: str, run_time: str | dt.datetime, fmt: str) -> str:
    """``<prefix><run time as yyyyMMdd_HHmmss>.<format>``."""
    return f"{prefix}{as_datetime(run_time).strftime(SNAPSHOT_FORMAT)}.{fmt}"


def publish_report(
    spark: SparkSession,
    report: DataFrame,
    prefix: str,
    run_time: str | dt.datetime,
    fmt: str = "parquet",
    trg: TargetRoles = TargetRoles(),
) -> tuple[str | None, int]:
    """Publish the report, in report order, as a new dataset stamped with the run time.

    Earlier snapshots stay in place. An existing name fails before anything is
    written. Returns (target or None when the report is empty, rows written).
    """
    target = snapshot_target(prefix, run_time, fmt)
    if storage.exists(spark, target):
        raise FileExistsError(f"snapshot {target} already exists")
    rows = write_if_rows(published(report_order(report, trg), trg), target, fmt, mode="errorifexists")
    return (target if rows else None), rows


def publish_snapshot(
    spark: SparkSession,
    report: DataFrame,
    prefix: str,
    run_time: str | dt.datetime,
    fmt: str = "parquet",
    trg: TargetRoles = TargetRoles(),
) -> str | None:
    """``publish_report`` returning only the target, None for an empty report."""
    return publish_report(spark, report, prefix, run_time, fmt, trg)[0]


def write_partitioned_report(report: DataFrame, path: str, trg: TargetRoles = TargetRoles()) -> None:
    """Write the report as Parquet with one folder per date, replacing only the
    dates present in ``report`` and leaving every other date folder in place."""
    (
        published(report, trg)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(trg.date)
        .parquet(path)
    )


def read_report(spark: SparkSession, path: str, fmt: str = "parquet", trg: TargetRoles = TargetRoles()) -> DataFrame:
    """A published report read back under the in-memory column names and types."""
    schema = report_schema(trg)
    if fmt == "csv":
        file_schema = T.StructType(
            [T.StructField(PUBLISHED_CHANGE_NAME if f.name == trg.change else f.name, f.dataType) for f in schema.fields]
        )
        df = spark.read.schema(file_schema).option("header", "true").option("escape", '"').csv(path)
    else:
        df = spark.read.parquet(path)
    df = df.withColumnsRenamed({PUBLISHED_CHANGE_NAME: trg.change})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
