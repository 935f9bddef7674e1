"""Selecting bars by the date folder their file is filed under."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.dates import as_date, folder_date


def _filed_under(key: Column, days: list[dt.date]) -> Column:
    # The plain key range lets the Parquet reader skip row groups by their
    # min/max statistics; membership of the key's first ten characters in
    # the set of wanted day texts makes the test exact (a hash lookup, no
    # date parsing per row).
    lo = days[0].isoformat()
    hi = (days[-1] + dt.timedelta(days=1)).isoformat()
    texts = [d.isoformat() for d in days]
    return (key >= F.lit(lo)) & (key < F.lit(hi)) & F.substring(key, 1, 10).isin(texts)


# A landed bar table partitioned by this column (the key's date folder) lets
# date-window scans prune whole partitions before any file is opened.
FOLDER_PARTITION = "folder_date"


def _partition_filter(bars: DataFrame, first: dt.date, last: dt.date) -> Column | None:
    if FOLDER_PARTITION not in bars.columns:
        return None
    return F.col(FOLDER_PARTITION).cast("date").between(F.lit(first), F.lit(last))


def land_bars(bars: DataFrame, path: str, key_col: str = "source_key") -> None:
    """Append bars to a Parquet table partitioned by their file's date folder,
    the layout date-window scans prune best."""
    bars.withColumn(FOLDER_PARTITION, folder_date(key_col)).write.mode("append").partitionBy(FOLDER_PARTITION).parquet(path)


def scan_date_range(bars: DataFrame, days: Iterable[str | dt.date], key_col: str = "source_key") -> DataFrame:
    """Rows of the files whose key starts with one of ``days`` as YYYY-MM-DD.

    Membership follows the file's folder, not the row's own date, so late bars
    filed under a requested day are included. Days with no files add nothing.
    """
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        return bars.where(F.lit(False))
    cond = _filed_under(F.col(key_col), wanted)
    part = _partition_filter(bars, wanted[0], wanted[-1])
    return bars.where(cond if part is None else part & cond)


def scan_window(bars: DataFrame, first: str | dt.date, last: str | dt.date, key_col: str = "source_key") -> DataFrame:
    """Rows of the files filed under any calendar day from ``first`` to ``last``."""
    a, b = as_date(first), as_date(last)
    if a > b:
        return bars.where(F.lit(False))
    days = [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
    cond = _filed_under(F.col(key_col), days)
    part = _partition_filter(bars, a, b)
    return bars.where(cond if part is None else part & cond)
