"""Daily values of tables too large to sort: same rows, no sort."""

import random

import pytest
from pyspark.sql import functions as F

from barsmith.operators.bars import kept_bars
from barsmith.operators.daily import _days_by_number, daily_ohlcv, stored_daily_ohlcv
from barsmith.roles import SourceRoles, TargetRoles
from tests.builders import bars

ROLES = (SourceRoles(), TargetRoles())

PRICES = [10.0, 10.1, 99.12345, 0.0, -0.0, -3.5, 1 / 3, 6e9, float("inf")]


def crowded_days(spark):
    """Days of few minutes, so that many bars share the first or last one; some days have unusual times or prices."""
    rng = random.Random(3)
    rows = []
    for n in range(3000):
        day = rng.randrange(400)
        prices = PRICES if day % 5 == 0 else PRICES[:3]
        time = rng.choice(["09:00", "09:01", "17:30"] + ["9:05", "09:00:30", "", "１０:00"] * (day % 7 == 0))
        start, end = rng.choice(prices), rng.choice(prices)
        rows.append((f"XX{day % 40}", "M", f"2024-03-{1 + day // 40:02}", time, start, end, start - 1, start + 1, n))
    return kept_bars(bars(spark, rows))


@pytest.mark.parametrize("max_unsettled", [5, 100_000])
def test_same_rows_as_the_ordered_aggregate(spark, max_unsettled):
    kept = crowded_days(spark).withColumn("big", F.col("TradedVolume") > 2500)
    marks = kept.groupBy("ISIN", "Date").agg(F.max("big").alias("big"))
    expected = daily_ohlcv(kept).join(marks, ["ISIN", "Date"])
    stored = stored_daily_ohlcv(kept, marks=["big"], max_unsettled=max_unsettled)
    assert stored.schema.simpleString() == expected.schema.simpleString()
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))


def test_only_days_that_need_the_order_are_read_again(spark):
    kept = kept_bars(bars(spark, [
        ("A", "M", "2024-03-01", "09:00", 1.5, 2.0, 1.0, 3.0, 1),
        ("A", "M", "2024-03-01", "17:30", 2.5, 2.0, 1.0, 3.0, 1),
        ("A", "M", "2024-03-01", "17:30", 2.5, 2.0, 1.0, 3.0, 1),
        ("B", "M", "2024-03-01", "09:00", 1.5, 2.0, 1.0, 3.0, 1),
        ("B", "M", "2024-03-01", "09:00", 1.6, 2.0, 1.0, 3.0, 1),
    ]))
    days = _days_by_number(kept, *ROLES)
    assert {row.ISIN: row.settled for row in days.collect()} == {"A": True, "B": False}
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
