"""Session settings and shared work locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "barsmith") -> SparkSession:
    """A session tuned for the report jobs.

    Adaptive execution re-plans joins from runtime sizes (a side becomes a
    broadcast only once its measured shuffle output is small), coalesces small
    shuffle partitions and splits skewed ones. The session time zone is UTC so
    date and timestamp text round-trips the same on every executor.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def check_local(master: str) -> None:
    """Refuse to go on without a shared folder unless everything runs in one process."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a local session, as in tests, a fresh local
    folder is created and registered, so later calls see the same root. On a
    cluster its executors could not share such a folder, so the setting is needed.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        check_local(spark.sparkContext.master)
        root = tempfile.mkdtemp(prefix="barsmith-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused location under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/barsmith-work/{label}-{uuid.uuid4().hex[:12]}"
