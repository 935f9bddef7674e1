"""Column roles and table schemas.

The report job binds columns by name. Callers can rename every source column
and both report keys; the measure names of the report stay fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceRoles:
    """Names of the bar columns the report reads.

    ``tiebreak`` orders bars that share a ``time``; a bar with the smallest
    ``(time, *tiebreak)`` opens the day and the largest closes it.
    """

    isin: str = "ISIN"
    mnemonic: str = "Mnemonic"
    date: str = "Date"
    time: str = "Time"
    start_price: str = "StartPrice"
    end_price: str = "EndPrice"
    min_price: str = "MinPrice"
    max_price: str = "MaxPrice"
    traded_volume: str = "TradedVolume"
    tiebreak: tuple[str, ...] = ("source_key", "line_no")

    @property
    def columns(self) -> list[str]:
        """The nine configured source columns, in configured order."""
        return [
            self.isin,
            self.mnemonic,
            self.date,
            self.time,
            self.start_price,
            self.end_price,
            self.min_price,
            self.max_price,
            self.traded_volume,
        ]


@dataclass(frozen=True)
class TargetRoles:
    """Names of the report columns."""

    isin: str = "ISIN"
    date: str = "Date"
    opening_price: str = "opening_price_eur"
    closing_price: str = "closing_price_eur"
    minimum_price: str = "minimum_price_eur"
    maximum_price: str = "maximum_price_eur"
    traded_volume: str = "daily_traded_volume"
    change: str = "change_prev_closing_pct"

    @property
    def columns(self) -> list[str]:
        return [
            self.isin,
            self.date,
            self.opening_price,
            self.closing_price,
            self.minimum_price,
            self.maximum_price,
            self.traded_volume,
            self.change,
        ]

    @property
    def price_columns(self) -> list[str]:
        return [self.opening_price, self.closing_price, self.minimum_price, self.maximum_price]


# Published report files head the change column with this name.
PUBLISHED_CHANGE_NAME = "change_prev_closing_%"

# Helper column holding the previous day's unrounded close.
PREV_CLOSE = "prev_closing_price"

# The fourteen columns of a bar source file, in the main venue's order.
SOURCE_FILE_COLUMNS = [
    "ISIN",
    "Mnemonic",
    "SecurityDesc",
    "SecurityType",
    "Currency",
    "SecurityID",
    "Date",
    "Time",
    "StartPrice",
    "MaxPrice",
    "MinPrice",
    "EndPrice",
    "TradedVolume",
    "NumberOfTrades",
]

# Spark types of the typed bar table built from source files.
SOURCE_FILE_TYPES = {
    "SecurityID": T.LongType(),
    "TradedVolume": T.LongType(),
    "NumberOfTrades": T.LongType(),
    "StartPrice": T.DoubleType(),
    "MaxPrice": T.DoubleType(),
    "MinPrice": T.DoubleType(),
    "EndPrice": T.DoubleType(),
    "Date": T.DateType(),
}


def report_schema(target: TargetRoles = TargetRoles()) -> T.StructType:
    """Schema of the daily report."""
    return T.StructType(
        [
            T.StructField(target.isin, T.StringType()),
            T.StructField(target.date, T.DateType()),
            T.StructField(target.opening_price, T.DoubleType()),
            T.StructField(target.closing_price, T.DoubleType()),
            T.StructField(target.minimum_price, T.DoubleType()),
            T.StructField(target.maximum_price, T.DoubleType()),
            T.StructField(target.traded_volume, T.LongType()),
            T.StructField(target.change, T.DoubleType()),
        ]
    )


def typed_bar_schema() -> T.StructType:
    """Schema of bars parsed from source files: location, then the 14 columns."""
    fields = [T.StructField("source_key", T.StringType()), T.StructField("line_no", T.LongType())]
    for name in SOURCE_FILE_COLUMNS:
        fields.append(T.StructField(name, SOURCE_FILE_TYPES.get(name, T.StringType())))
    return T.StructType(fields)


LEDGER_COLUMNS = ["source_date", "datetime_of_processing"]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_date", T.DateType()),
        T.StructField("datetime_of_processing", T.TimestampNTZType()),
    ]
)
