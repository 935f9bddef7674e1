"""Small bar tables built in tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ISIN", T.StringType()),
        T.StructField("Mnemonic", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("StartPrice", T.DoubleType()),
        T.StructField("EndPrice", T.DoubleType()),
        T.StructField("MinPrice", T.DoubleType()),
        T.StructField("MaxPrice", T.DoubleType()),
        T.StructField("TradedVolume", T.LongType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)


def bars(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (ISIN, Mnemonic, Date, Time, start, end, low, high, volume);
    each bar is filed under its own date, one line per bar."""
    full = []
    for i, r in enumerate(rows):
        day = r[2] or "2000-01-01"
        arrived = dt.datetime.fromisoformat(day) + dt.timedelta(hours=18)
        full.append((*r, f"{day}/{day}_bars.csv", i + 1, arrived))
    return spark.createDataFrame(full, BAR_SCHEMA)


def golden_bars(dates: list[str]) -> list[tuple]:
    """The nine single-instrument bars of the classic report example, with
    the given dates (one per bar)."""
    prices = [
        ("12:00", 20.19, 18.45, 18.20, 20.33, 877),
        ("15:00", 18.27, 21.19, 18.27, 21.34, 987),
        ("13:00", 20.21, 18.27, 18.21, 20.42, 633),
        ("14:00", 18.27, 21.19, 18.27, 21.34, 455),
        ("07:00", 20.58, 19.27, 18.89, 20.58, 9066),
        ("08:00", 19.27, 21.14, 19.27, 21.14, 1220),
        ("07:00", 23.58, 23.58, 23.58, 23.58, 1035),
        ("08:00", 23.58, 24.22, 23.31, 24.34, 1028),
        ("09:00", 24.22, 22.21, 22.21, 25.01, 1523),
    ]
    return [("AT0000A0E9W5", "SANT", d, *p) for d, p in zip(dates, prices)]


GOLDEN_A_DATES = ["2021-04-15", "2021-04-16", "2021-04-17", "2021-04-17", "2021-04-18", "2021-04-18", "2021-04-19", "2021-04-19", "2021-04-19"]
GOLDEN_B_DATES = ["2022-02-06", "2022-02-05", "2022-02-04", "2022-02-04", "2022-02-03", "2022-02-03", "2022-02-02", "2022-02-02", "2022-02-02"]


def report_rows(df: DataFrame) -> list[tuple]:
    return [
        (r["ISIN"], r["Date"].isoformat(), r["opening_price_eur"], r["closing_price_eur"], r["minimum_price_eur"],
         r["maximum_price_eur"], r["daily_traded_volume"], r["change_prev_closing_pct"])
        for r in df.orderBy("ISIN", "Date").collect()
    ]
