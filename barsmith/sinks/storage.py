"""File-system checks and renames through the session's Hadoop FileSystem.

Works for any URI the cluster is configured for (HDFS, object stores, local
files). Directory rename is atomic on HDFS and local file systems.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches the path ``pattern``."""
    fs, p = _fs_path(spark, pattern)
    return len(fs.globStatus(p) or []) > 0


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; True on success."""
    fs, p = _fs_path(spark, src)
    _, q = _fs_path(spark, dst)
    return bool(fs.rename(p, q))


def rename_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename the folder ``src`` to ``dst``; False if something exists there."""
    try:
        return rename(spark, src, dst)
    except Py4JJavaError:
        if exists(spark, dst):
            return False
        raise


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def modified_at(spark: SparkSession, path: str) -> float:
    """When the file was last written, in seconds since 1970."""
    fs, p = _fs_path(spark, path)
    return fs.getFileStatus(p).getModificationTime() / 1000


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and those above it where they are absent."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def create_exclusive(spark: SparkSession, path: str, content: str) -> bool:
    """Create a file only if none exists; False when another writer holds it."""
    fs, p = _fs_path(spark, path)
    try:
        out = fs.create(p, False)
    except Exception as exc:
        if "FileAlreadyExists" in type(exc).__name__ or "already exists" in str(exc):
            return False
        raise
    out.write(bytearray(content.encode("utf-8")))
    out.close()
    return True


def delete_own(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, True))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``, as Spark reports file paths."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())
