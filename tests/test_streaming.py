"""Streaming daily values and report equal the batch results, across a restart."""

from pyspark.sql import functions as F

from barsmith.operators.bars import kept_bars
from barsmith.operators.daily import daily_ohlcv
from barsmith.plans.report import daily_report
from barsmith.streaming.daily import bar_stream, run_daily_stream
from tests.builders import GOLDEN_A_DATES, bars, golden_bars


def sorted_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_with_restart_equals_batch(spark, tmp_path):
    table = bars(spark, golden_bars(GOLDEN_A_DATES))
    landing, daily, ckpt, report = (str(tmp_path / n) for n in ("landing", "daily", "ckpt", "report"))
    first, second = table.where("line_no <= 4"), table.where("line_no > 4")
    first.coalesce(1).write.parquet(landing)
    run_daily_stream(spark, bar_stream(spark, landing, table.schema), daily, ckpt, report_path=report, extract_date="2021-04-15")
    # A repeated delivery of one bar arrives after the restart.
    second.unionByName(table.where("line_no = 9")).coalesce(1).write.mode("append").parquet(landing)
    run_daily_stream(spark, bar_stream(spark, landing, table.schema), daily, ckpt, report_path=report, extract_date="2021-04-15")

    everything = table.unionByName(table.where("line_no = 9"))
    expected_daily = daily_ohlcv(kept_bars(everything))
    got_daily = spark.read.parquet(daily).withColumn("Date", F.col("Date").cast("date"))
    cols = expected_daily.columns
    assert sorted_rows(got_daily, cols) == sorted_rows(expected_daily, cols)

    expected_report = daily_report(everything, "2021-04-15")
    got_report = spark.read.parquet(report).withColumn("Date", F.col("Date").cast("date"))
    cols = expected_report.columns
    assert sorted_rows(got_report, cols) == sorted_rows(expected_report, cols)


def test_dependent_rows_look_past_the_window(spark):
    import datetime as dt

    from barsmith.operators.bars import kept_bars
    from barsmith.operators.daily import daily_ohlcv
    from barsmith.streaming.daily import dependent_report_rows

    rows = [
        ("A", "M", "2024-01-02", "09:00", 10.0, 10.0, 10.0, 10.0, 1),
        ("A", "M", "2024-03-01", "09:00", 11.0, 11.0, 11.0, 11.0, 1),
        ("A", "M", "2024-03-04", "09:00", 12.0, 12.0, 12.0, 12.0, 1),
        ("B", "M", "2024-02-28", "09:00", 5.0, 5.0, 5.0, 5.0, 1),
        ("B", "M", "2024-03-01", "09:00", 6.0, 6.0, 6.0, 6.0, 1),
    ]
    daily = daily_ohlcv(kept_bars(bars(spark, rows)))
    changed = spark.createDataFrame([("A", dt.date(2024, 3, 1)), ("B", dt.date(2024, 3, 1))], "ISIN string, Date date")
    got = sorted((r["ISIN"], r["Date"].isoformat(), r["change_prev_closing_pct"]) for r in dependent_report_rows(daily, changed).collect())
    assert got == [("A", "2024-03-01", 10.0), ("A", "2024-03-04", 9.09), ("B", "2024-03-01", 20.0)]


def test_first_batch_without_a_complete_bar(spark, tmp_path):
    rows = [("A", None, "2024-03-01", "09:00", 1.0, 1.0, 1.0, 1.0, 1), ("A", "M", "2024-03-01", "09:01", 2.0, 2.0, 2.0, 2.0, 1)]
    table = bars(spark, rows)
    landing, daily, ckpt, report = (str(tmp_path / n) for n in ("landing", "daily", "ckpt", "report"))
    for number in (1, 2):
        table.where(f"line_no = {number}").coalesce(1).write.mode("append").parquet(landing)
        run_daily_stream(spark, bar_stream(spark, landing, table.schema), daily, ckpt, report_path=report)
    assert [r.closing_price_eur for r in spark.read.parquet(report).collect()] == [2.0]
