"""Comparisons and indicators: reference SQL, and laws on made-up bars."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barsmith.ledger.store import parse_ledger
from barsmith.operators.indicators import trend_and_risk
from barsmith.operators.venues import price_differences
from barsmith.plans import market_jobs as M
from barsmith.plans import market_sql as MS
from barsmith.plans.corrections import committed_days, corrected_rows, rerun_corrections, with_late_flag
from barsmith.plans.merge import replace_partitions
from barsmith.plans.report import daily_report
from barsmith.sources.tables import price_bars, processing_ledger
from tests.builders import BAR_SCHEMA
from tests.oracle import assert_same, run_duckdb

CASES = [
    (M.venue_price_comparison_job, MS.VENUE_PRICE_COMPARISON_SQL),
    (M.trend_and_risk_indicators_job, MS.TREND_AND_RISK_INDICATORS_SQL),
    (M.named_daily_report_job, MS.NAMED_DAILY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), run_duckdb(tables, sql))


def test_venue_prices_at_ties_and_before_the_first_bar(spark):
    def bar(time, price, key="a", line=1, isin="X"):
        return (isin, "x", "2024-03-01", time, price, price, price, price, 1, key, line, dt.datetime(2024, 3, 1))

    main = [bar("09:00", 10.0), bar("09:00", 20.0, "b"), bar("09:00", 20.0, "b"), bar("09:30", 40.0)]
    second = [bar("08:59", 1.0), bar("09:00", 30.0), bar("09:29", 10.0), bar("09:29", 10.0), bar("10:00", 40.0), bar("09:00", 1.0, isin="Y")]
    got = price_differences(spark.createDataFrame(second, BAR_SCHEMA), spark.createDataFrame(main, BAR_SCHEMA)).collect()
    assert sorted((r.ISIN, r.matched_bars, r.unmatched_bars, r.mean_diff_pct, r.max_diff_pct) for r in got) == [("X", 4, 1, 37.5, 50.0), ("Y", 0, 1, None, None)]


def test_short_histories_have_no_averages(spark):
    rows = [("X", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i % 3)) for i in range(7)]
    got = trend_and_risk(spark.createDataFrame(rows, "ISIN string, Date date, closing_price_eur double"), short=2, long=4).orderBy("Date").collect()
    assert [r.average_2 for r in got] == [None, 0.5, 1.5, 1.0, 0.5, 1.5, 1.0]
    # The changes from 0 on the second, fifth and later days do not exist.
    assert [r.volatility_4 for r in got] == [None] * 7
    assert [r.drawdown_pct for r in got] == [None, 0.0, 0.0, -100.0, -50.0, 0.0, -100.0]


def test_isin_spelling_changes_no_row(spark, data_root, tmp_path):
    bars = price_bars(spark, os.path.join(data_root, "sf0.001"))
    respelt = F.when(F.col("line_no") % 3 == 0, F.concat(F.lit(" "), F.lower("ISIN"), F.lit("  "))).otherwise(F.col("ISIN"))
    for name, table in (("a", bars), ("b", bars.withColumn("ISIN", respelt))):
        table.write.parquet(f"{tmp_path}/{name}/price_bars.parquet")
    a, b = (sorted(map(str, M.named_daily_report_job(spark, f"{tmp_path}/{name}").collect())) for name in "ab")
    assert a == b and len(a) > 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_report_equals_a_full_one(spark, data_root, tmp_path, folder):
    tables = os.path.join(data_root, folder)
    bars, ledger, path = price_bars(spark, tables), parse_ledger(processing_ledger(spark, tables)), str(tmp_path / "report")
    early = daily_report(with_late_flag(bars, ledger).where("not late"), "1900-01-01")
    replace_partitions(early.join(committed_days(ledger), "Date", "left_semi").withColumn("corrected", F.lit(False)), path, "Date")
    assert rerun_corrections(spark, bars, ledger, path) > 0
    want = run_duckdb(tables, MS.CORRECTED_REPORT_SQL)
    assert_same(spark.read.parquet(path).select(*want.columns), want)
    assert rerun_corrections(spark, bars, ledger, path) == 0


def test_corrections_read_stored_days_instead_of_bars(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    bars, ledger = price_bars(spark, tables), parse_ledger(processing_ledger(spark, tables))
    plan = corrected_rows(bars, ledger)._jdf.queryExecution().optimizedPlan().toString()
    assert "StartPrice" not in plan
