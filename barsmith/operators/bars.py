"""Projections and filters on raw bars."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.dates import as_date, parse_iso_date
from barsmith.roles import SourceRoles


def select_columns(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order.

    A configured column the table lacks raises an ``AnalysisException`` when
    the plan is analysed; it is never filled with nulls.
    """
    return bars.select(*[F.col(c) for c in columns])


def is_complete(bars: DataFrame, columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null, nor NaN for float columns."""
    types = {f.name: f.dataType for f in bars.schema.fields}
    conds = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return out


def drop_incomplete_rows(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``; repeats are kept."""
    return bars.where(is_complete(bars, columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place; order, values and other names stay."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns."""
    return df.drop(*names)


def trim_lookback(report: DataFrame, date_col: str, extract_date: str | dt.date) -> DataFrame:
    """Keep rows dated on or after ``extract_date``.

    Applied after the previous close is taken, so the look-back days can feed
    the first reported day and are then removed.
    """
    return report.where(F.col(date_col) >= F.lit(as_date(extract_date)))


def bar_date(bars: DataFrame, date_col: str) -> Column:
    """The bar's trading date as a date, parsing ``YYYY-MM-DD`` text."""
    if isinstance(bars.schema[date_col].dataType, T.DateType):
        return F.col(date_col)
    return parse_iso_date(date_col)


def kept_bars(bars: DataFrame, src: SourceRoles = SourceRoles()) -> DataFrame:
    """Bars complete in all nine configured columns, with the date parsed.

    The tie-break columns are carried along; a date that does not parse
    counts as missing.
    """
    extra = [c for c in src.tiebreak if c not in src.columns]
    kept = drop_incomplete_rows(select_columns(bars, src.columns + extra), src.columns)
    return kept.withColumn(src.date, bar_date(kept, src.date)).where(F.col(src.date).isNotNull())
