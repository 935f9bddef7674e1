"""Rollups, quality checks and estimates against brute force on small tables."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from barsmith.operators import approx, quality, ranking
from barsmith.operators.bars import kept_bars
from barsmith.sources.tables import price_bars
from tests.builders import bars


def test_volume_quantiles_are_ranked_values(spark, sf001):
    kept = kept_bars(price_bars(spark, sf001))
    est = {r["ISIN"]: r for r in approx.approx_volume_quantiles(kept).collect()}
    values = defaultdict(list)
    for r in kept.select("ISIN", "TradedVolume").collect():
        values[r[0]].append(r[1])
    for isin, vols in values.items():
        vols.sort()
        n = len(vols)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est[isin][col]
            lo = next(i for i, x in enumerate(vols) if x == v) + 1
            hi = max(i for i, x in enumerate(vols) if x == v) + 1
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol, (isin, q, v)


def test_distinct_instruments_within_five_percent(spark, sf001):
    table = price_bars(spark, sf001)
    est = {r[0]: r[1] for r in approx.approx_distinct_instruments_per_day(table).collect()}
    exact = defaultdict(set)
    for r in table.select("Date", "ISIN").where("ISIN IS NOT NULL AND Date IS NOT NULL").collect():
        exact[dt.date.fromisoformat(r[0])].add(r[1])
    assert set(est) == set(exact)
    for day, isins in exact.items():
        assert abs(est[day] - len(isins)) <= 0.05 * len(isins)


def test_validation_reasons_and_nulls(spark):
    rows = [
        ("A", "M", "2024-01-02", "09:00", 5.0, 5.0, 6.0, 4.0, 1),
        ("B", "M", "2024-01-02", "09:00", 0.0, 1.0, 0.5, 2.0, -1),
        ("C", None, "2024-01-02", "09:00", None, 1.0, 0.5, 2.0, 1),
        ("D", "M", "2024-01-02", "09:00", 1.0, 1.0, 0.5, 2.0, 1),
    ]
    passing, failing = quality.split_valid_bars(bars(spark, rows))
    got = {r["ISIN"]: r["reasons"] for r in failing.collect()}
    assert got == {
        "A": ["low_above_high", "outside_range"],
        "B": ["negative_volume", "non_positive_price", "outside_range"],
        "C": ["incomplete"],
    }
    assert [r["ISIN"] for r in passing.collect()] == ["D"]
    assert passing.columns == bars(spark, rows).columns


def test_top_movers_tie_breaks_by_isin(spark):
    report = spark.createDataFrame(
        [("B", dt.date(2024, 1, 2), 5.0), ("A", dt.date(2024, 1, 2), -5.0), ("C", dt.date(2024, 1, 2), 1.0), ("D", dt.date(2024, 1, 2), None)],
        "ISIN string, Date date, change_prev_closing_pct double",
    ).withColumn("daily_traded_volume", F.lit(1).cast("bigint"))
    got = [(r["rank"], r["ISIN"]) for r in ranking.top_movers_per_day(report, k=2).orderBy("rank").collect()]
    assert got == [(1, "A"), (2, "B")]


def test_on_time_values_sort_only_what_they_need(spark):
    from barsmith.operators.arrivals import on_time_daily_ohlcv
    from tests.builders import BAR_SCHEMA

    plan = on_time_daily_ohlcv(spark.createDataFrame([], BAR_SCHEMA).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    aggregated = plan.split("Aggregate ", 1)[1].splitlines()[1]
    assert "StartPrice" in aggregated and "Mnemonic" not in aggregated and "EndPrice" not in aggregated
