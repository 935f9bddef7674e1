"""Raw lines of stored CSV objects, in any character encoding Spark decodes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.csvtext import has_value, header_position, separator_of, split_fields
from barsmith.roles import SOURCE_FILE_COLUMNS
from barsmith.sinks import storage


def read_raw_lines(spark: SparkSession, root: str, encoding: str = "UTF-8", glob: str = "*.csv") -> DataFrame:
    """One row per physical line of every matching object under ``root``:
    ``source_key`` (the key below root), ``line_no`` from 0 and ``line``.

    Objects are decoded with ``encoding`` (UTF-8, ISO-8859-1, US-ASCII,
    UTF-16 variants) on the executors. Each object is one task's unit, as
    the object store serves it; zero-byte objects and names starting with
    ``_`` or ``.`` are skipped. A final line break adds no line.
    """
    base = storage.qualify(spark, root).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .where(F.col("length") > 0)
    )
    text = F.regexp_replace(F.decode(F.col("content"), encoding), "(\r?\n)$", "")
    return files.select(
        F.substring(F.col("path"), len(base) + 1, 1 << 30).alias("source_key"),
        F.posexplode(F.split(text, "\r?\n", -1)).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("bigint"))


def _is_data(x):
    return (x["line_no"] > 0) & (x["line"] != "")


def split_raw_files(spark: SparkSession, root: str, encoding: str = "UTF-8", glob: str = "*.csv") -> DataFrame:
    """Stored CSV objects split into fields without any shuffle.

    Each object arrives as one row, so its header, separator, column
    positions and whether any field holds a value are computed within that
    row; every line is split once inside the row and the lines are then
    unnested. Output has the shape of ``csv_lines.split_by_header``.
    """
    base = storage.qualify(spark, root).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .where(F.col("length") > 0)
    )
    text = F.regexp_replace(F.decode(F.col("content"), encoding), "(\r?\n)$", "")
    # Exploding an array of one fixes its value. Otherwise Spark would decode and
    # split the whole object again for every line that is split below.
    per_file = files.select(
        F.substring(F.col("path"), len(base) + 1, 1 << 30).alias("source_key"),
        F.explode(F.array(F.split(text, "\r?\n", -1))).alias("_lines"),
    )
    per_file = per_file.select("*", F.explode(F.array(separator_of(F.col("_lines")[0]))).alias("sep"))
    per_file = per_file.select("*", F.explode(F.array(split_fields(F.col("_lines")[0], F.col("sep")))).alias("header"))
    split_lines = F.transform(
        F.col("_lines"),
        lambda line, i: F.struct(
            i.cast("bigint").alias("line_no"), line.alias("line"), split_fields(line, F.col("sep")).alias("fields")
        ),
    )
    per_file = per_file.select("*", F.explode(F.array(split_lines)).alias("_split")).drop("_lines")
    per_file = per_file.withColumn(
        "has_value", F.exists(F.col("_split"), lambda x: _is_data(x) & has_value(x["fields"]))
    ).withColumns({f"_pos_{n}": header_position(F.col("header"), n) for n in SOURCE_FILE_COLUMNS})
    lines = per_file.select("*", F.inline("_split")).drop("_split")
    lines = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    return lines.withColumn("count_ok", F.size("fields") == F.size("header"))


def list_objects(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """The object listing under ``root``: key below root, size and upload time.

    Spark's file index lists the folders (in parallel for many folders) and
    only path, length and modification time are selected, so no object is
    read. Like every Spark file source it skips names starting with ``_`` or
    ``.`` and zero-byte objects: the listing holds what a scan would read.
    """
    base = storage.qualify(spark, root).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return files.select(
        F.substring(F.col("path"), len(base) + 1, 1 << 30).alias("source_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )


def list_all_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root``, also those that scans skip: markers, partial
    uploads and zero-byte objects. Columns as in ``list_objects``.

    The entries directly under ``root``, such as one folder a day, are dealt
    to tasks, and each task lists what its folders hold.
    """
    base = storage.qualify(spark, root).rstrip("/")
    uri = base.replace("file:/", "file:///", 1) if base.startswith("file:/") else base
    entries = spark.createDataFrame([(name,) for name in storage.list_names(spark, root)], "name string")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            entry = store.get_file_info(f"{top}/{name}")
            found = store.get_file_info(fs.FileSelector(entry.path, recursive=True)) if entry.type == fs.FileType.Directory else [entry]
            rows = [(f.path[len(top) + 1 :], f.size, f.mtime.replace(tzinfo=None)) for f in found if f.type == fs.FileType.File]
            kinds = {"source_key": pa.string(), "size_bytes": pa.int64(), "last_modified": pa.timestamp("us")}
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    return entries.repartition("name").mapInArrow(listed, "source_key string, size_bytes long, last_modified timestamp_ntz")
