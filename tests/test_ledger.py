"""Ledger storage and the run window, with a fixed as-of day T."""

import datetime as dt

import pytest

from barsmith.ledger import store, window
from barsmith.roles import LEDGER_SCHEMA

T = dt.date(2024, 8, 10)


def d(n: int) -> dt.date:
    return T - dt.timedelta(days=n)


def seed(spark, root, days, header=("source_date", "datetime_of_processing")):
    rows = [(x.isoformat(), "2024-08-01 06:00:00") for x in days]
    text = spark.createDataFrame(rows, "a string, b string").toDF(*header)
    text.coalesce(1).write.option("header", "true").csv(f"{root}/v=000001")


def window_of(spark, root, first):
    ledger = store.read_ledger(spark, root)
    extract = window.extract_date(spark, ledger, first, T)
    days = [r["day"] for r in window.backfill_window(spark, extract, T).orderBy("day").collect()]
    return extract, days


@pytest.mark.parametrize(
    "first,extract,scan_from",
    [(d(1), d(1), d(2)), (d(4), d(2), d(3)), (d(7), d(7), d(8))],
)
def test_window_with_gaps(spark, tmp_path, first, extract, scan_from):
    root = str(tmp_path / "ledger")
    seed(spark, root, [d(3), d(4)])
    got_extract, days = window_of(spark, root, first)
    assert got_extract == extract
    assert days[0] == scan_from and days[-1] == T and len(days) == (T - scan_from).days + 1


def test_window_up_to_date_is_empty(spark, tmp_path):
    root = str(tmp_path / "ledger")
    seed(spark, root, [T, d(1)])
    assert window_of(spark, root, T) == (None, [])


def test_window_without_ledger_starts_at_first_date(spark, tmp_path):
    extract, days = window_of(spark, str(tmp_path / "none"), d(2))
    assert extract == d(2) and days == [d(3), d(2), d(1), T]


def test_first_date_after_as_of_is_empty(spark):
    assert window.calendar_spine(spark, T + dt.timedelta(days=1), T).count() == 0
    assert window.extract_date(spark, None, T + dt.timedelta(days=1), T) is None


def test_wrong_header_is_refused_on_read_and_append(spark, tmp_path):
    root = str(tmp_path / "ledger")
    seed(spark, root, [d(1)], header=("wrong_column", "datetime_of_processing"))
    with pytest.raises(store.WrongLedgerError):
        store.read_ledger(spark, root)
    days = window.calendar_days(spark, d(2), d(2))
    with pytest.raises(store.WrongLedgerError):
        store.append_ledger(spark, root, days, "2024-08-10 06:00:00")
    assert len(store.file_headers(spark, store.current_location(spark, root)).collect()) == 1


def test_append_creates_then_adds(spark, tmp_path):
    root = str(tmp_path / "ledger")
    days = window.calendar_days(spark, "2024-08-08", "2024-08-09")
    assert store.append_ledger(spark, root, days, "2024-08-10 12:00:00") == 2
    headers = {r["header"] for r in store.file_headers(spark, store.current_location(spark, root)).collect()}
    assert headers == {"source_date,datetime_of_processing"}
    assert store.append_ledger(spark, root, days.where("false"), "2024-08-10 12:00:00") == 0
    assert store.append_ledger(spark, root, window.calendar_days(spark, "2024-08-08", "2024-08-08"), "2024-08-11 06:00:00") == 1
    rows = sorted((r[0].isoformat(), r[1].isoformat(sep=" ")) for r in store.read_ledger(spark, root).collect())
    assert rows == [
        ("2024-08-08", "2024-08-10 12:00:00"),
        ("2024-08-08", "2024-08-11 06:00:00"),
        ("2024-08-09", "2024-08-10 12:00:00"),
    ]


def test_empty_date_list_writes_no_ledger(spark, tmp_path):
    root = str(tmp_path / "ledger")
    assert store.append_ledger(spark, root, window.calendar_days(spark, T, d(1)), "2024-08-10 06:00:00") == 0
    assert store.current_location(spark, root) is None


def test_bare_date_processing_time_reads_as_midnight(spark):
    text = spark.createDataFrame([("2024-04-01", "2024-04-02"), ("2024-04-01", "2024-04-02 06:07:08")], "source_date string, datetime_of_processing string")
    parsed = store.parse_ledger(text)
    assert parsed.schema == LEDGER_SCHEMA
    assert sorted(r[1] for r in parsed.collect()) == [dt.datetime(2024, 4, 2), dt.datetime(2024, 4, 2, 6, 7, 8)]


def test_header_only_ledger_is_empty_not_an_error(spark, tmp_path):
    root = str(tmp_path / "ledger")
    seed(spark, root, [])
    assert store.read_ledger(spark, root).count() == 0


def test_compaction_keeps_dates_and_latest_time(spark, tmp_path):
    root = str(tmp_path / "ledger")
    days = window.calendar_days(spark, "2024-08-08", "2024-08-09")
    store.append_ledger(spark, root, days, "2024-08-10 06:00:00")
    store.append_ledger(spark, root, days, "2024-08-11 06:00:00")
    before = {r[0] for r in store.read_ledger(spark, root).collect()}
    assert store.compact_ledger(spark, root) == 2
    assert store.compact_ledger(spark, root) == 2
    after = store.read_ledger(spark, root).collect()
    assert {r[0] for r in after} == before
    assert {r[1] for r in after} == {dt.datetime(2024, 8, 11, 6)}


def test_gap_ranges_group_consecutive_days(spark):
    missing = spark.createDataFrame(
        [(dt.date(2024, 1, x),) for x in (3, 4, 5, 9, 11, 12)], "source_date date"
    )
    got = sorted(tuple(r) for r in window.gap_ranges(missing).collect())
    assert got == [
        (dt.date(2024, 1, 3), dt.date(2024, 1, 5), 3),
        (dt.date(2024, 1, 9), dt.date(2024, 1, 9), 1),
        (dt.date(2024, 1, 11), dt.date(2024, 1, 12), 2),
    ]
