"""Each query over the sf0.01 tables equals its reference SQL run by DuckDB."""

import os

import pytest

from barsmith.plans import csv_jobs as C
from barsmith.plans import ledger_jobs as L
from barsmith.plans import ledger_sql as LS
from barsmith.plans import publish_jobs as P
from barsmith.plans import report_jobs as R
from barsmith.plans import report_sql as RS
from barsmith.sources import csv_sql as CS
from tests.oracle import assert_same, run_duckdb

CASES = [
    (R.daily_report_job, RS.DAILY_REPORT_SQL, False),
    (R.select_columns_job, RS.SELECT_COLUMNS_SQL, False),
    (R.drop_incomplete_rows_job, RS.DROP_INCOMPLETE_ROWS_SQL, False),
    (R.rename_columns_job, RS.RENAME_COLUMNS_SQL, False),
    (R.drop_columns_job, RS.DROP_COLUMNS_SQL, False),
    (R.trim_lookback_job, RS.TRIM_LOOKBACK_SQL, False),
    (R.report_order_job, RS.REPORT_ORDER_SQL, True),
    (R.daily_ohlcv_job, RS.DAILY_OHLCV_SQL, False),
    (R.daily_vwap_job, RS.DAILY_VWAP_SQL, False),
    (R.opening_price_job, RS.OPENING_PRICE_SQL, False),
    (R.closing_price_job, RS.CLOSING_PRICE_SQL, False),
    (R.previous_close_job, RS.PREVIOUS_CLOSE_SQL, False),
    (R.percent_change_job, RS.PERCENT_CHANGE_SQL, False),
    (R.round_measures_job, RS.ROUND_MEASURES_SQL, False),
    (R.scan_date_range_job, RS.SCAN_DATE_RANGE_SQL, False),
    (R.empty_input_report_job, RS.EMPTY_INPUT_REPORT_SQL, False),
    (R.hourly_ohlcv_job, RS.HOURLY_OHLCV_SQL, False),
    (R.weekly_ohlcv_job, RS.WEEKLY_OHLCV_SQL, False),
    (R.monthly_ohlcv_job, RS.MONTHLY_OHLCV_SQL, False),
    (R.on_time_daily_ohlcv_job, RS.ON_TIME_DAILY_OHLCV_SQL, False),
    (R.exact_duplicate_bars_job, RS.EXACT_DUPLICATE_BARS_SQL, False),
    (R.bar_quality_by_file_job, RS.BAR_QUALITY_BY_FILE_SQL, False),
    (R.misfiled_bars_job, RS.MISFILED_BARS_SQL, False),
    (R.bar_validation_quarantine_job, RS.BAR_VALIDATION_QUARANTINE_SQL, False),
    (R.late_file_arrivals_job, RS.LATE_FILE_ARRIVALS_SQL, False),
    (R.file_manifest_job, RS.FILE_MANIFEST_SQL, False),
    (R.instrument_day_coverage_job, RS.INSTRUMENT_DAY_COVERAGE_SQL, False),
    (R.forward_filled_closes_job, RS.FORWARD_FILLED_CLOSES_SQL, False),
    (R.top_movers_per_day_job, RS.TOP_MOVERS_PER_DAY_SQL, False),
    (R.top_volume_per_day_job, RS.TOP_VOLUME_PER_DAY_SQL, False),
    (P.first_run_backfill_job, RS.FIRST_RUN_BACKFILL_SQL, False),
    (P.first_run_lookback3_job, RS.FIRST_RUN_LOOKBACK3_SQL, False),
    (P.publish_and_commit_job, LS.PUBLISH_AND_COMMIT_SQL, False),
    (P.publish_snapshot_job, RS.PUBLISH_SNAPSHOT_SQL, False),
    (C.csv_scan_job, CS.CSV_SCAN_SQL, False),
    (C.union_files_by_name_job, CS.UNION_FILES_BY_NAME_SQL, False),
    (C.csv_header_profile_job, CS.CSV_HEADER_PROFILE_SQL, False),
    (C.csv_skip_empty_files_job, CS.CSV_SKIP_EMPTY_FILES_SQL, False),
    (C.csv_malformed_lines_job, CS.CSV_MALFORMED_LINES_SQL, False),
    (C.csv_daily_report_job, RS.CSV_DAILY_REPORT_SQL, False),
    (C.combined_venue_report_job, RS.COMBINED_VENUE_REPORT_SQL, False),
    (C.csv_ingest_to_bars_job, CS.CSV_SCAN_SQL, False),
    (C.file_load_reconciliation_job, CS.FILE_LOAD_RECONCILIATION_SQL, False),
    (L.calendar_spine_job, LS.CALENDAR_SPINE_SQL, False),
    (L.processed_dates_job, LS.PROCESSED_DATES_SQL, False),
    (L.missing_dates_job, LS.MISSING_DATES_SQL, False),
    (L.earliest_missing_date_job, LS.EARLIEST_MISSING_DATE_SQL, False),
    (L.backfill_window_job, LS.BACKFILL_WINDOW_SQL, False),
    (L.commit_dates_job, LS.COMMIT_DATES_SQL, False),
    (L.date_parse_format_job, LS.DATE_PARSE_FORMAT_SQL, False),
    (L.ledger_union_job, LS.LEDGER_UNION_SQL, False),
    (L.ledger_gap_ranges_job, LS.LEDGER_GAP_RANGES_SQL, False),
    (L.ledger_rerun_history_job, LS.LEDGER_RERUN_HISTORY_SQL, False),
    (L.ledger_compaction_rows_job, LS.LEDGER_COMPACTION_SQL, False),
    (L.late_bars_after_commit_job, LS.LATE_BARS_AFTER_COMMIT_SQL, False),
    (L.empty_committed_days_job, LS.EMPTY_COMMITTED_DAYS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), run_duckdb(sf001, sql), ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql, ordered):
    """The same on a small copy of the tables with extra nulls, repeated rows
    and repeated keys."""
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), run_duckdb(odd, sql), ordered=ordered)
