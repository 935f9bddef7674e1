"""Bars from stored CSV objects, opening only the wanted days' objects.

Objects are filed under keys that start with their day, such as
``2024-03-13/2024-03-13_x.csv``. ``day_objects`` turns a window of days into one
path pattern, so other days' objects are neither listed in full nor opened.

Lines come from Spark's splittable text reader: an object of any size is read
by many tasks. A line's place is ``(block, row)``: where its part of the object
starts, and the line's order within the task that read it. That orders the
lines of an object exactly as they stand in it.

Each object has its own separator and column order. Its header, the first line
that names the instrument column, is found in a first pass that keeps only such
lines; the second pass splits each line once and binds its fields by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.csvtext import has_value, header_position, separator_of, split_fields
from barsmith.functions.dates import as_date
from barsmith.roles import SOURCE_FILE_COLUMNS, SourceRoles
from barsmith.sinks import storage
from barsmith.sources.csv_lines import bars_of_split, typed_value

# Bars read from stored objects are ordered within a minute by their place in the object.
STORED_BAR_ROLES = SourceRoles(tiebreak=("source_key", "block", "row"))


def day_objects(spark: SparkSession, root: str, first: str | dt.date, last: str | dt.date) -> str | None:
    """A path pattern for the objects filed under the days from ``first`` to ``last``; None if there are none."""
    a, b = as_date(first), as_date(last)
    days = [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]
    if not days:
        return None
    pattern = f"{root.rstrip('/')}/{{{','.join(days)}}}*"
    return pattern if storage.matches(spark, pattern) else None


def stored_lines(spark: SparkSession, root: str, pattern: str | None = None, encoding: str = "UTF-8", glob: str = "*.csv") -> DataFrame:
    """One row per line of the objects under ``root`` (or of those that ``pattern`` names):
    source_key (the key below root), block, row and line.

    ``encoding`` is any that keeps line breaks as single bytes, such as UTF-8 or ISO-8859-1.
    """
    base = storage.qualify(spark, root).rstrip("/") + "/"
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n")
    text = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    return reader.text(pattern or root).select(
        F.substring(F.col("_metadata.file_path"), len(base) + 1, 1 << 30).alias("source_key"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace(text, "\r$", "").alias("line"),
    )


def stored_headers(lines: DataFrame, names: str = SourceRoles().isin) -> DataFrame:
    """One row per object: the first line with a field called ``names``, its separator and fields."""
    sep = separator_of(F.col("line"))
    named = lines.where(F.contains("line", F.lit(names))).where(F.array_contains(split_fields(F.col("line"), sep), names))
    first = named.groupBy("source_key").agg(F.min_by("line", F.struct("block", "row")).alias("header_line"))
    split = first.withColumn("sep", separator_of(F.col("header_line"))).withColumn("header", split_fields(F.col("header_line"), F.col("sep")))
    return split.withColumns({f"_pos_{n}": header_position(F.col("header"), n) for n in SOURCE_FILE_COLUMNS})


def bars_from_lines(lines: DataFrame) -> DataFrame:
    """Typed bars: source_key, block, row and the fourteen source columns.

    No bar: a line that repeats the header, with the wrong field count, with a
    value that fails its column's type, or with null tokens alone; and any
    line of an object without an instrument column.
    """
    data = lines.where(F.col("line") != "").join(stored_headers(lines), "source_key").where(F.col("line") != F.col("header_line"))
    split = data.withColumn("fields", split_fields(F.col("line"), F.col("sep")))
    flagged = split.withColumn("count_ok", F.size("fields") == F.size("header")).withColumn("has_value", has_value(F.col("fields")))
    return bars_of_split(flagged, STORED_BAR_ROLES.tiebreak)


def stored_bars(spark: SparkSession, root: str, first: str | dt.date, last: str | dt.date, encoding: str = "UTF-8", glob: str = "*.csv") -> DataFrame:
    """Bars of the objects filed under the days from ``first`` to ``last``; no other object is opened."""
    pattern = day_objects(spark, root, first, last)
    if pattern is not None:
        return bars_from_lines(stored_lines(spark, root, pattern, encoding, glob))
    empty = spark.createDataFrame([], "source_key string, block long, row long, " + ", ".join(f"{n} string" for n in SOURCE_FILE_COLUMNS))
    return empty.select(*STORED_BAR_ROLES.tiebreak, *[typed_value(F.col(n), n).alias(n) for n in SOURCE_FILE_COLUMNS])


def typed_bars_from_files(spark: SparkSession, root: str, encoding: str = "UTF-8", glob: str = "*.csv") -> DataFrame:
    """Bars of every CSV object under ``root``: source_key and the fourteen source columns."""
    return bars_from_lines(stored_lines(spark, root, None, encoding, glob)).drop("block", "row")
