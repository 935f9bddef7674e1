"""Reading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed one-minute bars of the main venue, one row per bar and file line."""
    return read_table(spark, tables_dir, "price_bars")


def bar_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of the second venue's CSV files, one row per physical line."""
    return read_table(spark, tables_dir, "bar_file_lines")


def source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The object listing under the source root."""
    return read_table(spark, tables_dir, "source_files")


def processing_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of an earlier job, as text."""
    return read_table(spark, tables_dir, "processing_ledger")
