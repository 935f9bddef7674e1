"""Date and timestamp text of bars, file keys and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
PROCESSING_FORMAT = "yyyy-MM-dd HH:mm:ss"
SNAPSHOT_FORMAT = "%Y%m%d_%H%M%S"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; text in any other form gives null.

    The shape is checked with a length and three character tests and the text
    is then cast, which is several times cheaper per row than parsing with a
    format pattern; the cast rejects impossible days and non-digits. The last
    character must be a digit, as the cast ignores what follows a short day.
    """
    c = _c(col)
    shaped = (
        (F.length(c) == 10)
        & (F.substring(c, 5, 1) == "-")
        & (F.substring(c, 8, 1) == "-")
        & F.substring(c, 10, 1).between("0", "9")
    )
    return F.when(shaped, c.try_cast("date"))


def parse_processing_time(col: Column | str) -> Column:
    """Ledger processing text to ``timestamp_ntz``.

    ``YYYY-MM-DD HH:MM:SS`` is read as written; a bare ``YYYY-MM-DD`` reads as
    midnight of that day.
    """
    c = _c(col)
    full = F.when(F.length(c) == 10, F.concat(c, F.lit(" 00:00:00"))).otherwise(c)
    return F.to_timestamp_ntz(full, F.lit(PROCESSING_FORMAT))


def format_date(col: Column | str) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(_c(col), DATE_FORMAT)


def format_processing_time(col: Column | str) -> Column:
    """A timestamp as yyyy-MM-dd HH:mm:ss text."""
    return F.date_format(_c(col), PROCESSING_FORMAT)


def folder_date(key: Column | str) -> Column:
    """The date a source object is filed under: its key's first 10 characters."""
    return parse_iso_date(F.substring(_c(key), 1, 10))


def timestamp_ntz_literal(value: str | dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of any time zone setting."""
    text = as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(text), F.lit(PROCESSING_FORMAT))


def as_date(value: str | dt.date) -> dt.date:
    """A date from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    """A datetime from a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)
