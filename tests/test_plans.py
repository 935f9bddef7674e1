"""Plan shape: no Python in the report, two shuffles of day rows, pushed-down scans."""

from barsmith.plans.csv_jobs import csv_scan_job
from barsmith.plans.report import daily_report
from barsmith.sources.bar_scan import scan_window
from barsmith.sources.tables import price_bars


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    text = executed_plan(df)
    return text.split("+- == Initial Plan ==")[0]


def test_report_has_no_python_and_two_shuffles(spark, sf001):
    plan = final_plan(daily_report(price_bars(spark, sf001), "2024-03-04"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_min_by" in plan and "partial_sum" in plan


def test_date_window_scan_pushes_key_range(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = daily_report(scan_window(price_bars(spark, sf001), "2024-04-08", "2024-04-12"), "2024-04-09")
    plan = executed_plan(df)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(source_key,2024-04-08)" in pushed
    assert "LessThan(source_key,2024-04-13)" in pushed


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = executed_plan(daily_report(price_bars(spark, sf001), "2024-03-04"))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("SecurityDesc", "NumberOfTrades", "arrived_at", "Currency"):
        assert unused not in read


def test_csv_parsing_stays_in_the_jvm(spark, sf001):
    plan = executed_plan(csv_scan_job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_landed_table_prunes_date_partitions(spark, sf001, tmp_path):
    from barsmith.sources.bar_scan import land_bars

    path = str(tmp_path / "landed")
    land_bars(price_bars(spark, sf001), path)
    landed = spark.read.parquet(path)
    scan = scan_window(landed, "2024-04-08", "2024-04-12")
    plan = executed_plan(scan.select("source_key"))
    assert "PartitionFilters: [isnotnull(folder_date" in plan
    expected = scan_window(price_bars(spark, sf001), "2024-04-08", "2024-04-12")
    assert scan.count() == expected.count()
    assert daily_report(scan, "2024-04-09").count() == daily_report(expected, "2024-04-09").count()
