"""Keyed upserts into a table with one folder per day, and settings they rely on."""

import datetime as dt
import math

import pytest

from barsmith.operators.quality import validation_reasons
from barsmith.plans.merge import replace_partitions, stage_upsert, upsert_partitions
from barsmith.session import check_local

SCHEMA = "Date date, ISIN string, close double"


def rows(spark, path):
    return sorted((r.Date.day, r.ISIN, r.close) for r in spark.read.parquet(path).collect())


def test_empty_first_update_then_one_day_at_a_time(spark, tmp_path):
    path = str(tmp_path / "table")
    day = [dt.date(2024, 3, n) for n in range(1, 4)]

    def upsert(data):
        upsert_partitions(spark, spark.createDataFrame(data, SCHEMA), path, ["ISIN", "Date"], "Date")

    upsert([])
    upsert([(day[0], "A", 1.0), (day[0], "B", 2.0)])
    upsert([(day[1], "A", 3.0)])
    upsert([])
    upsert([(day[0], "A", 4.0), (day[2], "C", 5.0)])
    upsert([(day[0], "A", 4.0), (day[2], "C", 5.0)])
    assert rows(spark, path) == [(1, "A", 4.0), (1, "B", 2.0), (2, "A", 3.0), (3, "C", 5.0)]


def test_stopped_replacement_is_finished_by_the_next_upsert(spark, tmp_path):
    path, keys = str(tmp_path / "table"), ["ISIN", "Date"]
    days = [dt.date(2024, 3, n) for n in range(1, 4)]
    upsert_partitions(spark, spark.createDataFrame([(day, name, 1.0) for day in days for name in "AB"], SCHEMA), path, keys, "Date")
    stage_upsert(spark, spark.createDataFrame([(days[0], "A", 2.0), (days[1], "A", 2.0), (days[2], "C", 2.0)], SCHEMA), path, keys, "Date")
    # The writer stops here: one day is replaced, the next has lost B, the last is as it was.
    replace_partitions(spark.createDataFrame([(days[0], "A", 2.0), (days[0], "B", 1.0), (days[1], "A", 2.0)], SCHEMA), path, "Date")
    upsert_partitions(spark, spark.createDataFrame([], SCHEMA), path, keys, "Date")
    want = [(1, "A", 2.0), (1, "B", 1.0), (2, "A", 2.0), (2, "B", 1.0), (3, "A", 1.0), (3, "B", 1.0), (3, "C", 2.0)]
    assert rows(spark, path) == want
    upsert_partitions(spark, spark.createDataFrame([(days[1], "B", 5.0)], SCHEMA), path, keys, "Date")
    assert rows(spark, path) == [row if row[:2] != (2, "B") else (2, "B", 5.0) for row in want]


def test_cluster_needs_a_shared_folder():
    check_local("local[4]")
    for master in "spark://host:7077", "yarn", "local-cluster[2,1,1024]":
        with pytest.raises(ValueError):
            check_local(master)


def test_nan_price_is_a_missing_value(spark):
    names = ["ISIN", "Mnemonic", "Date", "Time", "StartPrice", "EndPrice", "MinPrice", "MaxPrice", "TradedVolume"]
    bar = ("X", "x", "2024-03-01", "08:00", math.nan, 1.0, 0.5, 2.0, 3)
    assert spark.createDataFrame([bar], names).select(validation_reasons()).first()[0] == ["incomplete"]
