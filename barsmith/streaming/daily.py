"""Daily values and the report kept current while bar files keep arriving.

The stream's aggregation state lives in Spark's state store under the query
checkpoint, so a stop and restart resumes from the last committed batch and
counts no row twice. Each batch's changed instrument-days are upserted into
a Parquet table (one folder per Date) by key, which makes replaying a batch
harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.change import percent_change
from barsmith.functions.dates import as_date
from barsmith.functions.rounding import round_half_even
from barsmith.operators.bars import kept_bars
from barsmith.operators.daily import daily_ohlcv
from barsmith.plans.merge import upsert_partitions
from barsmith.roles import PREV_CLOSE, SourceRoles, TargetRoles
from barsmith.session import checkpoint_root


def bar_stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """Bar files landing as Parquet under ``landing``, read as a stream; with
    None for ``files_per_batch``, all files that are new make one batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_daily_stream(
    spark: SparkSession,
    bars: DataFrame,
    daily_path: str,
    checkpoint: str,
    src: SourceRoles = SourceRoles(),
    trg: TargetRoles = TargetRoles(),
    report_path: str | None = None,
    extract_date: str | dt.date | None = None,
) -> None:
    """Run the stream until every available file is processed.

    Daily values per instrument and day are a streaming aggregation in update
    mode; each batch upserts its changed rows into ``daily_path``. With
    ``report_path``, the batch then recomputes the report rows that depend on
    them (the changed days and each instrument's next day, whose change uses
    the changed close) and upserts those rows from ``extract_date`` on.
    """
    checkpoint_root(spark)
    daily = daily_ohlcv(kept_bars(bars, src), src, trg)
    keys = [trg.isin, trg.date]

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        # The batch's rows are written once into the checkpoint folder, so the
        # upserts below read them without re-running the batch's aggregation.
        changed = changed.checkpoint()
        if changed.isEmpty():
            return
        upsert_partitions(spark, changed, daily_path, keys, trg.date)
        if report_path is not None:
            daily_table = spark.read.parquet(daily_path).withColumn(trg.date, F.col(trg.date).cast("date"))
            rows = dependent_report_rows(daily_table, changed.select(*keys), trg)
            if extract_date is not None:
                rows = rows.where(F.col(trg.date) >= F.lit(as_date(extract_date)))
            upsert_partitions(spark, rows, report_path, keys, trg.date)

    query = daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(on_batch).start()
    query.processAllAvailable()
    query.stop()


def dependent_report_rows(
    daily: DataFrame,
    changed_keys: DataFrame,
    trg: TargetRoles = TargetRoles(),
    window_days: int = 10,
) -> DataFrame:
    """Report rows to refresh after ``changed_keys`` changed: those keys and
    each instrument's next day, with the change against the previous close.

    Reads are bounded by dates. Changed days and their next days all lie on
    or after the earliest changed day, so the daily table is read from
    ``window_days`` before that day on (pruning older Date folders). Only an
    instrument with no earlier row inside that window looks further back,
    and then only for its one latest earlier row.
    """
    first_changed = changed_keys.agg(F.min(trg.date)).first()[0]
    if first_changed is None:
        return daily.limit(0).select(*trg.columns)
    lo = first_changed - dt.timedelta(days=window_days)
    per_isin = changed_keys.groupBy(trg.isin).agg(F.min(trg.date).alias("_first"))
    recent = daily.where(F.col(trg.date) >= F.lit(lo)).join(per_isin.select(trg.isin), trg.isin, "left_semi")
    covered = (
        recent.join(per_isin, trg.isin)
        .where(F.col(trg.date) < F.col("_first"))
        .select(trg.isin)
        .distinct()
    )
    uncovered = per_isin.select(trg.isin).join(covered, trg.isin, "left_anti")
    older = (
        daily.where(F.col(trg.date) < F.lit(lo))
        .join(uncovered, trg.isin, "left_semi")
        .groupBy(trg.isin)
        .agg(F.max_by(F.struct(*[c for c in daily.columns if c != trg.isin]), trg.date).alias("_last"))
        .select(trg.isin, "_last.*")
    )
    hist = recent.unionByName(older.select(*recent.columns))
    w = Window.partitionBy(trg.isin).orderBy(trg.date)
    with_prev = hist.withColumn(PREV_CLOSE, F.lag(trg.closing_price).over(w)).withColumn(
        "_prev_date", F.lag(trg.date).over(w)
    )
    flagged = changed_keys.withColumn("_changed", F.lit(True))
    self_hit = with_prev.join(flagged, [trg.isin, trg.date], "left")
    prev_hit = flagged.withColumnRenamed(trg.date, "_prev_date").withColumnRenamed("_changed", "_prev_changed")
    both = self_hit.join(prev_hit, [trg.isin, "_prev_date"], "left")
    need = both.where(F.col("_changed").isNotNull() | F.col("_prev_changed").isNotNull())
    out = need.withColumn(trg.change, percent_change(trg.closing_price, PREV_CLOSE))
    rounded = out.withColumns({c: round_half_even(c) for c in [*trg.price_columns, trg.change]})
    return rounded.select(*trg.columns)


def run_arrival_counts(spark: SparkSession, bars: DataFrame, table_path: str, checkpoint: str) -> None:
    """Per hour of arrival and file, the rows seen so far; streaming
    aggregation in update mode upserted by (hour, file)."""
    hour = F.date_trunc("hour", F.col("arrived_at")).cast("timestamp_ntz")
    counts = bars.groupBy(hour.alias("arrival_hour"), F.col("source_key")).agg(F.count(F.lit(1)).alias("rows"))

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        dated = changed.withColumn("arrival_date", F.to_date("arrival_hour"))
        upsert_partitions(spark, dated, table_path, ["arrival_hour", "source_key"], "arrival_date")

    query = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(on_batch).start()
    query.processAllAvailable()
    query.stop()


def arrivals_per_hour(table: DataFrame) -> DataFrame:
    """Files and rows per arrival hour from the per-file counts."""
    return table.groupBy(F.col("arrival_hour").cast("timestamp_ntz").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows")
    )
