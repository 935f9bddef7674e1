"""The daily report: the two classic examples and the decided edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.functions.rounding import round_half_even
from barsmith.operators.bars import kept_bars, select_columns
from barsmith.operators.daily import closing_price, daily_ohlcv, opening_price
from barsmith.plans.report import daily_report
from barsmith.roles import SourceRoles, TargetRoles, report_schema
from barsmith.sources.bar_scan import scan_window
from tests.builders import GOLDEN_A_DATES, GOLDEN_B_DATES, bars, golden_bars, report_rows

ISIN = "AT0000A0E9W5"


def test_golden_ascending_dates(spark):
    table = bars(spark, golden_bars(GOLDEN_A_DATES))
    scan = scan_window(table, "2021-04-16", "2021-04-19")
    assert scan.count() == 8
    got = report_rows(daily_report(scan, "2021-04-17"))
    assert got == [
        (ISIN, "2021-04-17", 20.21, 18.27, 18.21, 21.34, 1088, 0.0),
        (ISIN, "2021-04-18", 20.58, 19.27, 18.89, 21.14, 10286, 5.47),
        (ISIN, "2021-04-19", 23.58, 24.22, 22.21, 25.01, 3586, 25.69),
    ]


def test_golden_descending_dates_first_run(spark):
    table = bars(spark, golden_bars(GOLDEN_B_DATES))
    got = report_rows(daily_report(scan_window(table, "2022-02-02", "2022-02-06"), "2022-02-03"))
    assert got == [
        (ISIN, "2022-02-03", 20.58, 19.27, 18.89, 21.14, 10286, -20.44),
        (ISIN, "2022-02-04", 20.21, 18.27, 18.21, 21.34, 1088, -5.19),
        (ISIN, "2022-02-05", 18.27, 18.27, 18.27, 21.34, 987, 0.0),
        (ISIN, "2022-02-06", 20.19, 20.19, 18.20, 20.33, 877, 10.51),
    ]


def test_close_is_last_start_price_not_end_price(spark):
    table = bars(spark, golden_bars(GOLDEN_A_DATES))
    closes = {r["Date"].isoformat(): r["closing_price_eur"] for r in daily_ohlcv(kept_bars(table)).collect()}
    assert closes["2021-04-17"] == 18.27


def test_null_in_unused_column_drops_the_bar(spark):
    rows = [
        ("X1", None, "2024-01-02", "09:00", 5.0, 5.0, 5.0, 5.0, 100),
        ("X1", "M", "2024-01-02", "10:00", 6.0, 6.0, 6.0, 6.0, 10),
        ("X1", "M", "2024-01-02", "11:00", 7.0, None, 7.0, 7.0, 1),
        ("X1", "M", "2024-01-02", "12:00", float("nan"), 7.0, 7.0, 7.0, 1),
    ]
    got = report_rows(daily_report(bars(spark, rows), "2024-01-01"))
    assert got == [("X1", "2024-01-02", 6.0, 6.0, 6.0, 6.0, 10, None)]


def test_ties_and_input_order_do_not_change_the_report(spark):
    rows = []
    for isin in ("A", "B"):
        for t, p in (("09:00", 1.0), ("09:00", 2.0), ("09:01", 3.0), ("09:01", 4.0)):
            rows.append((isin, "M", "2024-01-02", t, p, p, p, p, 1))
    base = bars(spark, rows)
    expected = report_rows(daily_report(base, "2024-01-01"))
    # Ties at one time go to the smaller (source_key, line_no): line order.
    assert expected[0][2:4] == (1.0, 4.0)
    for parts in (1, 3, 7):
        shuffled = base.repartition(parts).orderBy(F.rand(seed=parts))
        assert report_rows(daily_report(shuffled, "2024-01-01")) == expected


def test_repeated_bars_count_twice_in_volume(spark):
    row = ("A", "M", "2024-01-02", "09:00", 1.0, 1.0, 1.0, 1.0, 7)
    table = bars(spark, [row]).unionByName(bars(spark, [row]))
    assert report_rows(daily_report(table, "2024-01-01"))[0][6] == 14


def test_monday_change_needs_lookback(spark):
    rows = [
        ("A", "M", "2024-01-05", "09:00", 10.0, 10.0, 10.0, 10.0, 1),
        ("A", "M", "2024-01-08", "09:00", 11.0, 11.0, 11.0, 11.0, 1),
    ]
    table = bars(spark, rows)
    one_day = daily_report(scan_window(table, "2024-01-07", "2024-01-08"), "2024-01-08")
    three_days = daily_report(scan_window(table, "2024-01-05", "2024-01-08"), "2024-01-08")
    assert report_rows(one_day)[0][7] is None
    assert report_rows(three_days)[0][7] == 10.0


@pytest.mark.parametrize(
    "value,expected", [(0.125, 0.12), (1.015, 1.01), (0.545, 0.55), (0.575, 0.57), (-0.001, 0.0), (None, None)]
)
def test_round_half_even_on_scaled_double(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    got = df.select(round_half_even("x").alias("r")).first()["r"]
    assert got == expected
    if expected == 0.0:
        assert str(got) == "0.0"


def test_zero_previous_close_gives_null_change(spark):
    rows = [
        ("A", "M", "2024-01-02", "09:00", 0.0, 0.0, 0.0, 0.0, 1),
        ("A", "M", "2024-01-03", "09:00", 1.0, 1.0, 1.0, 1.0, 1),
        ("A", "M", "2024-01-04", "09:00", 0.0, 0.0, 0.0, 0.0, 1),
    ]
    got = report_rows(daily_report(bars(spark, rows), "2024-01-01"))
    assert [r[7] for r in got] == [None, None, -100.0]


def test_renamed_column_roles_keep_values(spark):
    table = bars(spark, golden_bars(GOLDEN_A_DATES))
    renames = {"ISIN": "inst", "Date": "d", "Time": "t", "StartPrice": "sp", "MinPrice": "lo", "MaxPrice": "hi", "TradedVolume": "q"}
    src = SourceRoles(isin="inst", date="d", time="t", start_price="sp", min_price="lo", max_price="hi", traded_volume="q")
    trg = TargetRoles(isin="isin", date="date")
    renamed = daily_report(table.withColumnsRenamed(renames), "2021-04-17", src, trg)
    assert renamed.columns[:2] == ["isin", "date"]
    plain = daily_report(table, "2021-04-17")
    assert [tuple(r) for r in renamed.orderBy("date").collect()] == [tuple(r) for r in plain.orderBy("Date").collect()]


def test_missing_configured_column_fails(spark):
    table = bars(spark, golden_bars(GOLDEN_A_DATES)).drop("Mnemonic")
    with pytest.raises(Exception):
        select_columns(table, SourceRoles().columns).collect()


def test_empty_input_gives_empty_report_with_schema(spark):
    empty = bars(spark, []).where("false")
    report = daily_report(empty, "2024-01-01")
    assert report.count() == 0
    assert report.schema == report_schema()


def test_opening_and_closing_price_on_every_bar(spark):
    table = bars(spark, golden_bars(GOLDEN_A_DATES))
    kept = kept_bars(table)
    opens = {(r["Date"], r["line_no"]): r["opening_price_eur"] for r in opening_price(kept).collect()}
    closes = {(r["Date"], r["line_no"]): r["closing_price_eur"] for r in closing_price(kept).collect()}
    day = dt.date(2021, 4, 19)
    assert {v for (d, _), v in opens.items() if d == day} == {23.58}
    assert {v for (d, _), v in closes.items() if d == day} == {24.22}
    assert len(opens) == len(closes) == 9


def test_files_beside_and_below_the_date_folder_are_scanned(spark):
    from barsmith.sources.bar_scan import scan_date_range

    rows = [("A", "M", "2024-01-02", "09:00", 1.0, 1.0, 1.0, 1.0, 1)] * 3
    table = bars(spark, rows).withColumn(
        "source_key",
        F.element_at(F.array(F.lit("2024-01-02_x.csv"), F.lit("2024-01-02/sub/y.csv"), F.lit("2024-01-03/z.csv")), F.col("line_no").cast("int")),
    )
    keys = sorted(r["source_key"] for r in scan_date_range(table, ["2024-01-02"]).collect())
    assert keys == ["2024-01-02/sub/y.csv", "2024-01-02_x.csv"]
