"""Whole runs: first run, no-op rerun, gap backfill, crash between publish and commit."""

import datetime as dt

import pytest

from barsmith.ledger import lock, store
from barsmith.ledger.lock import LockLostError, RunLockedError
from barsmith.ledger.window import calendar_days
from barsmith.plans.incremental import RunSettings, run_exclusive, run_incremental, snapshot_or_empty
from barsmith.sinks import storage
from barsmith.sinks.writers import WrongFormatError
from barsmith.sources.csv_files import STORED_BAR_ROLES, stored_bars
from tests.builders import GOLDEN_B_DATES, bars, golden_bars, report_rows

ISIN = "AT0000A0E9W5"


def ledger_dates(spark, root):
    return sorted(r[0] for r in store.read_ledger(spark, root).collect())


@pytest.fixture()
def table(spark):
    return bars(spark, golden_bars(GOLDEN_B_DATES))


def test_first_run_reports_and_creates_ledger(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    settings = RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:00:00")
    outcome = run_incremental(spark, table, ledger, prefix, settings)
    assert outcome.extract_date == dt.date(2022, 2, 3) and outcome.report_rows == 4
    assert [r[7] for r in report_rows(snapshot_or_empty(spark, outcome, settings))] == [-20.44, -5.19, 0.0, 10.51]
    assert ledger_dates(spark, ledger) == [dt.date(2022, 2, d) for d in (3, 4, 5, 6)]
    assert outcome.snapshot.endswith("r_20220207_060000.parquet")


def test_second_run_with_same_as_of_does_nothing(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    run_incremental(spark, table, ledger, prefix, RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:00:00"))
    again = run_incremental(spark, table, ledger, prefix, RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 07:00:00"))
    assert (again.extract_date, again.snapshot, again.committed_dates) == (None, None, 0)
    assert storage.list_names(spark, str(tmp_path / "report1")) == ["r_20220207_060000.parquet"]
    assert len(ledger_dates(spark, ledger)) == 4


def test_gap_is_redone_from_the_gap(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    text = spark.createDataFrame([("2022-02-03", "2022-02-04 06:00:00"), ("2022-02-05", "2022-02-06 06:00:00"), ("2022-02-06", "2022-02-07 06:00:00")], "source_date string, datetime_of_processing string")
    store.seed_ledger(spark, ledger, text)
    outcome = run_incremental(spark, table, ledger, prefix, RunSettings.of("2022-02-03", "2022-02-06", "2022-02-08 06:00:00"))
    assert outcome.extract_date == dt.date(2022, 2, 4)
    got = report_rows(snapshot_or_empty(spark, outcome, RunSettings.of("2022-02-03", "2022-02-06", "2022-02-08 06:00:00")))
    assert [r[1] for r in got] == ["2022-02-04", "2022-02-05", "2022-02-06"]
    assert got[0][7] == -5.19
    dates = ledger_dates(spark, ledger)
    assert dates.count(dt.date(2022, 2, 5)) == 2 and len(dates) == 6


def test_crash_before_commit_repeats_the_window(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    first = run_incremental(spark, table, ledger, prefix, RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:00:00"), stop_before_commit=True)
    assert first.snapshot is not None and store.current_location(spark, ledger) is None
    second = run_incremental(spark, table, ledger, prefix, RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:30:00"))
    assert second.extract_date == first.extract_date and second.report_rows == first.report_rows
    assert len(storage.list_names(spark, str(tmp_path / "report1"))) == 2
    stamps = {r[1] for r in store.read_ledger(spark, ledger).collect()}
    assert stamps == {dt.datetime(2022, 2, 7, 6, 30)}


def test_window_without_files_still_commits(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    outcome = run_incremental(spark, table, ledger, prefix, RunSettings.of("2022-03-01", "2022-03-03", "2022-03-04 06:00:00"))
    assert outcome.snapshot is None and outcome.committed_dates == 3


def test_wrong_ledger_header_fails_before_any_write(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    text = spark.createDataFrame([("2022-02-03", "x")], "wrong_column string, datetime_of_processing string")
    text.write.option("header", "true").csv(f"{ledger}/v=000001")
    with pytest.raises(store.WrongLedgerError):
        run_incremental(spark, table, ledger, prefix, RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:00:00"))
    assert not storage.exists(spark, str(tmp_path / "report1"))


def test_wrong_format_fails_before_any_write(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    with pytest.raises(WrongFormatError):
        run_incremental(spark, table, ledger, prefix, RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:00:00", fmt="xlsx"))
    assert not storage.exists(spark, str(tmp_path / "report1")) and store.current_location(spark, ledger) is None


def test_overlapping_run_is_refused(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    settings = RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:00:00")
    held = lock.acquire(spark, ledger, "other run")
    with pytest.raises(RunLockedError):
        run_exclusive(spark, table, ledger, prefix, settings, "this run")
    lock.release(spark, held)
    assert run_exclusive(spark, table, ledger, prefix, settings, "this run").committed_dates == 4
    later = RunSettings.of("2022-02-03", "2022-02-07", "2022-02-08 06:00:00")
    assert run_exclusive(spark, table, ledger, prefix, later, "next run").committed_dates == 1


def test_expired_lock_is_taken_over_and_its_run_cannot_commit(spark, tmp_path, table):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    first, second = (RunSettings.of("2022-02-03", "2022-02-06", f"2022-02-07 0{h}:00:00") for h in (6, 7))

    def meanwhile(snapshot):
        assert storage.exists(spark, snapshot)
        with pytest.raises(RunLockedError):
            run_exclusive(spark, table, ledger, prefix, second, "too early")
        assert run_exclusive(spark, table, ledger, prefix, second, "takes over", dt.timedelta(0)).committed_dates == 4

    with pytest.raises(LockLostError):
        run_exclusive(spark, table, ledger, prefix, first, "hangs", on_published=meanwhile)
    assert {r[1].hour for r in store.read_ledger(spark, ledger).collect()} == {7} and len(ledger_dates(spark, ledger)) == 4
    assert len(storage.list_names(spark, str(tmp_path / "report1"))) == 2


def test_decided_commit_is_finished_by_the_next_run(spark, tmp_path, table, monkeypatch):
    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    settings = RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:00:00")

    def killed(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(lock, "_move_into_ledger", killed)
        with pytest.raises(KeyboardInterrupt):
            run_exclusive(spark, table, ledger, prefix, settings, "killed while it commits")
    assert store.read_ledger(spark, ledger) is None
    again = RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 07:00:00")
    assert run_exclusive(spark, table, ledger, prefix, again, "next").committed_dates == 0
    assert {r[1].hour for r in store.read_ledger(spark, ledger).collect()} == {6} and len(ledger_dates(spark, ledger)) == 4


def test_append_during_compaction_is_refused_not_lost(spark, tmp_path, monkeypatch):
    ledger, days = str(tmp_path / "ledger"), calendar_days(spark, "2022-02-03", "2022-02-04")
    store.append_ledger(spark, ledger, days, "2022-02-05 06:00:00")
    compacted = store.compacted

    def meanwhile(rows):
        with pytest.raises(RunLockedError):
            store.append_ledger(spark, ledger, calendar_days(spark, "2022-02-05", "2022-02-05"), "2022-02-06 06:00:00")
        return compacted(rows)

    monkeypatch.setattr(store, "compacted", meanwhile)
    assert store.compact_ledger(spark, ledger) == 2
    store.append_ledger(spark, ledger, calendar_days(spark, "2022-02-05", "2022-02-05"), "2022-02-06 06:00:00")
    assert [d.day for d in ledger_dates(spark, ledger)] == [3, 4, 5]


def test_stored_objects_outside_the_window_are_not_opened(spark, tmp_path):
    # Made-up objects: one a day, one without a folder, one with a later day's bar, and one too old.
    header = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"
    root = tmp_path / "objects"
    for key, rows in {
        "2022-02-01/old.csv": ["X,x,2022-02-01,09:00,1,1,1,1,1"],
        "2022-02-02/a.csv": ["X,x,2022-02-02,09:00,2,2,2,2,2", "X,x,2022-02-02,09:00,4,4,4,4,1"],
        "2022-02-03_b.csv": ["X,x,2022-02-03,09:00,5,5,5,5,5", "X,,2022-02-03,08:00,9,9,9,9,9"],
        "2022-02-04/sub/c.csv": ["X,x,2022-02-03,09:01,3,3,3,3,3", "Y,y,2022-02-04,09:01,3,3,3,3,nan"],
        "2022-02-05/empty.csv": [],
    }.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text("\n".join([header, *rows]) + "\n")
    opened = []

    def objects(first, last):
        bars = stored_bars(spark, str(root), first, last)
        opened.extend(name.split("/objects/")[1] for name in bars.inputFiles())
        return bars

    ledger, prefix = str(tmp_path / "ledger"), str(tmp_path / "report1/r_")
    settings = RunSettings.of("2022-02-03", "2022-02-06", "2022-02-07 06:00:00", src=STORED_BAR_ROLES)
    outcome = run_incremental(spark, objects, ledger, prefix, settings)
    assert report_rows(snapshot_or_empty(spark, outcome, settings)) == [("X", "2022-02-03", 5.0, 3.0, 3.0, 5.0, 8, -25.0)]
    assert sorted(set(opened)) == ["2022-02-02/a.csv", "2022-02-03_b.csv", "2022-02-04/sub/c.csv", "2022-02-05/empty.csv"]
    opened.clear()
    assert run_incremental(spark, objects, ledger, prefix, settings).extract_date is None and opened == []
    later = RunSettings.of("2022-02-03", "2022-03-06", "2022-03-07 06:00:00", src=STORED_BAR_ROLES)
    assert run_incremental(spark, lambda a, b: objects("2022-03-01", b), ledger, prefix, later).snapshot is None
