"""Sinks: round trips, the write guard, snapshots and partition replacement."""

import pytest

from barsmith.plans.report import daily_report
from barsmith.roles import report_schema
from barsmith.sinks import storage
from barsmith.sinks.writers import (
    WrongFormatError,
    csv_sink,
    guarded_write,
    parquet_sink,
    publish_snapshot,
    read_report,
    write_partitioned_report,
)
from tests.builders import GOLDEN_A_DATES, bars, golden_bars


@pytest.fixture()
def report(spark):
    return daily_report(bars(spark, golden_bars(GOLDEN_A_DATES)), "2021-04-15")


def test_csv_round_trip_with_published_header(spark, tmp_path, report):
    path = str(tmp_path / "csv")
    spark.createDataFrame([("old",)], "x string").write.csv(path)
    csv_sink(report, path)
    headers = {l.value for l in spark.read.text(path).collect() if l.value.startswith("ISIN")}
    assert headers == {
        "ISIN,Date,opening_price_eur,closing_price_eur,minimum_price_eur,maximum_price_eur,daily_traded_volume,change_prev_closing_%"
    }
    back = read_report(spark, path, "csv")
    assert sorted(back.collect()) == sorted(report.collect())
    first_day = [l.value for l in spark.read.text(path).collect() if "2021-04-15" in l.value]
    assert first_day[0].endswith(",877,")


def test_csv_keeps_quotes_and_spaces(spark, tmp_path):
    df = spark.createDataFrame([('a "b", c ', 1)], "ISIN string, n int")
    path = str(tmp_path / "q")
    guarded_write(df, path, "csv")
    lines = [l.value for l in spark.read.text(path).collect()]
    assert '"a ""b"", c ",1' in lines


def test_parquet_round_trip_replaces_target(spark, tmp_path, report):
    path = str(tmp_path / "pq")
    spark.createDataFrame([(1,)], "other int").write.parquet(path)
    parquet_sink(report, path)
    back = read_report(spark, path)
    assert back.schema == report_schema()
    assert sorted(back.collect()) == sorted(report.collect())


def test_two_column_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 3), (2, 4)], "col1 bigint, col2 bigint")
    for fmt in ("csv", "parquet"):
        path = str(tmp_path / fmt)
        assert guarded_write(df, path, fmt)
        reader = spark.read.schema("col1 bigint, col2 bigint").option("header", "true")
        assert sorted(tuple(r) for r in reader.format(fmt).load(path).collect()) == [(1, 3), (2, 4)]


def test_guard_checks_emptiness_before_format(spark, tmp_path, report):
    empty = spark.createDataFrame([], report_schema())
    assert guarded_write(empty, str(tmp_path / "a"), "wrong_format") is False
    assert not storage.exists(spark, str(tmp_path / "a"))
    with pytest.raises(WrongFormatError):
        guarded_write(report, str(tmp_path / "b"), "wrong_format")
    assert not storage.exists(spark, str(tmp_path / "b"))


def test_snapshots_accumulate_and_never_overwrite(spark, tmp_path, report):
    prefix = str(tmp_path / "report1/daily_")
    a = publish_snapshot(spark, report, prefix, "2024-06-01 06:00:00")
    b = publish_snapshot(spark, report, prefix, "2024-06-02 06:00:00")
    assert a.endswith("daily_20240601_060000.parquet") and b.endswith("daily_20240602_060000.parquet")
    with pytest.raises(FileExistsError):
        publish_snapshot(spark, report, prefix, "2024-06-01 06:00:00")
    assert read_report(spark, a).count() == report.count()
    assert publish_snapshot(spark, report.where("false"), prefix, "2024-06-03 06:00:00") is None
    assert len(storage.list_names(spark, str(tmp_path / "report1"))) == 2


def test_partitioned_write_replaces_only_written_dates(spark, tmp_path, report):
    path = str(tmp_path / "parts")
    write_partitioned_report(report, path)
    newer = report.where("Date = DATE'2021-04-19'").withColumn("daily_traded_volume", report.daily_traded_volume * 0 + 1)
    write_partitioned_report(newer, path)
    back = {r["Date"].isoformat(): r["daily_traded_volume"] for r in spark.read.parquet(path).collect()}
    assert back["2021-04-19"] == 1 and back["2021-04-18"] == 10286 and len(back) == 5
