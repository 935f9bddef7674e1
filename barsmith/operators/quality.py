"""Data-quality checks on delivered bars and source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.dates import folder_date, parse_iso_date
from barsmith.roles import SourceRoles


def _any_null(columns: list[str]) -> Column:
    out = F.col(columns[0]).isNull()
    for c in columns[1:]:
        out = out | F.col(c).isNull()
    return out


def validation_reasons(src: SourceRoles = SourceRoles()) -> Column:
    """The names of the checks a bar fails, sorted ascending.

    ``incomplete``: a null or NaN among the nine report columns, as the report
    drops them; ``low_above_high``: low above high; ``negative_volume``: volume
    below zero; ``non_positive_price``: a price at or below zero;
    ``outside_range``: start or end price outside [low, high]. A comparison
    with a missing value does not fail.
    """
    prices = [F.when(~F.isnan(c), F.col(c)) for c in (src.start_price, src.end_price, src.min_price, src.max_price)]
    start, end, lo, hi = prices
    missing = _any_null(src.columns)
    for price in prices:
        missing = missing | price.isNull()

    def fails(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    non_positive = fails(prices[0] <= 0)
    for p in prices[1:]:
        non_positive = non_positive | fails(p <= 0)
    outside = fails(start < lo) | fails(start > hi) | fails(end < lo) | fails(end > hi)
    checks = [
        ("incomplete", missing),
        ("low_above_high", fails(lo > hi)),
        ("negative_volume", fails(F.col(src.traded_volume) < 0)),
        ("non_positive_price", non_positive),
        ("outside_range", outside),
    ]
    # Listed in ascending name order, so compacting keeps the order.
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def split_valid_bars(bars: DataFrame, src: SourceRoles = SourceRoles()) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with a ``reasons`` column)."""
    flagged = bars.withColumn("reasons", validation_reasons(src))
    failing = flagged.where(F.size("reasons") > 0)
    passing = flagged.where(F.size("reasons") == 0).drop("reasons")
    return passing, failing


def quarantine_bars(bars: DataFrame, quarantine_path: str, src: SourceRoles = SourceRoles()) -> DataFrame:
    """Write failing bars, with their reasons, to a Parquet quarantine dataset
    and return the passing bars for the next step."""
    passing, failing = split_valid_bars(bars, src)
    failing.write.mode("overwrite").parquet(quarantine_path)
    return passing


def exact_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Bar rows delivered more than once, by file and line, with the number of
    copies. Copies of a file line are identical, so the location names them."""
    return (
        bars.groupBy("source_key", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def bar_quality_by_file(bars: DataFrame, src: SourceRoles = SourceRoles()) -> DataFrame:
    """Per source file: rows, repeated rows, incomplete rows and rows dated
    outside the file's date folder; counts include repeats.

    Tasks combine their rows per file, with the line numbers seen as bitmaps,
    so neither a large file nor many repeats add rows to the shuffle.
    """
    own = parse_iso_date(src.date)
    misfiled = F.coalesce(own.isNotNull() & (own != folder_date("source_key")), F.lit(False))
    seen = bars.groupBy("source_key", F.expr("bitmap_bucket_number(line_no)").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr("bitmap_count(bitmap_construct_agg(bitmap_bit_position(line_no)))").alias("lines"),
        F.count_if(_any_null(src.columns)).alias("incomplete"),
        F.count_if(misfiled).alias("misfiled"),
    )
    per_file = seen.groupBy("source_key").agg(*[F.sum(c).alias(c) for c in ("rows", "lines", "incomplete", "misfiled")])
    return per_file.select(
        "source_key",
        folder_date("source_key").alias("folder_date"),
        "rows",
        (F.col("rows") - F.col("lines")).alias("repeated_rows"),
        F.col("incomplete").alias("incomplete_rows"),
        F.col("misfiled").alias("misfiled_rows"),
    )


def misfiled_bars(bars: DataFrame, src: SourceRoles = SourceRoles()) -> DataFrame:
    """Bars whose own date differs from their file's date folder; one row per
    file line, however often it was delivered."""
    own = parse_iso_date(src.date)
    folder = folder_date("source_key")
    return (
        bars.where(own.isNotNull() & (own != folder))
        .select("source_key", "line_no", F.col(src.isin).alias("ISIN"), own.alias("Date"), folder.alias("folder_date"))
        .dropDuplicates(["source_key", "line_no"])
    )


def readable_objects(listing: DataFrame) -> DataFrame:
    """Objects a CSV scan opens: keys ending in ``.csv`` with bytes, whose last
    path segment starts with neither ``_`` nor ``.``."""
    name = F.element_at(F.split(F.col("source_key"), "/"), -1)
    return listing.where(
        F.col("source_key").endswith(".csv")
        & (F.col("size_bytes") > 0)
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def late_file_arrivals(listing: DataFrame, run_hour: int = 6) -> DataFrame:
    """Readable objects that landed after the morning run following their
    folder date (``folder_date + 1 day`` at ``run_hour``), with the calendar
    days between the folder date and the landing date."""
    readable = readable_objects(listing).withColumn("folder_date", folder_date("source_key"))
    deadline = F.make_timestamp_ntz(
        F.year(F.date_add("folder_date", 1)),
        F.month(F.date_add("folder_date", 1)),
        F.dayofmonth(F.date_add("folder_date", 1)),
        F.lit(run_hour),
        F.lit(0),
        F.lit(0),
    )
    return readable.where(F.col("last_modified") > deadline).select(
        "source_key",
        "folder_date",
        F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
        F.datediff(F.to_date("last_modified"), F.col("folder_date")).cast("int").alias("days_late"),
    )


def file_load_reconciliation(listing: DataFrame, bars: DataFrame, lines: DataFrame) -> DataFrame:
    """Every object key that is listed or gave rows, with its size, its loaded
    rows and ``status``: ``not_listed``, ``loaded`` or ``no_rows``.

    A bar row read twice counts once, a CSV header not at all. Repeats are
    combined per task as bitmaps of line numbers before the shuffle.
    """
    place = ["source_key", F.expr("bitmap_bucket_number(line_no)").alias("bucket")]
    seen = bars.groupBy(*place).agg(F.expr("bitmap_count(bitmap_construct_agg(bitmap_bit_position(line_no)))").alias("rows"))
    counted = lines.groupBy("source_key").agg(F.count(F.when(F.col("line_no") > 0, 1)).alias("rows"))
    loaded = seen.select("source_key", "rows").unionByName(counted).groupBy("source_key").agg(F.sum("rows").alias("loaded_rows"))
    both = listing.select("source_key", "size_bytes", F.lit(True).alias("listed")).join(loaded, "source_key", "full")
    rows = F.coalesce("loaded_rows", F.lit(0)).cast("bigint")
    status = F.when(F.col("listed").isNull(), "not_listed").when(rows > 0, "loaded").otherwise("no_rows")
    return both.select("source_key", "size_bytes", rows.alias("loaded_rows"), status.alias("status"))
