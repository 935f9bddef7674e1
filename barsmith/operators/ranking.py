"""Per-day rankings of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.roles import TargetRoles


def top_movers_per_day(report: DataFrame, k: int = 5, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Per day, the ``k`` instruments with the largest absolute change against
    their previous close; ties go to the smaller instrument id."""
    w = Window.partitionBy(trg.date).orderBy(F.abs(trg.change).desc(), F.col(trg.isin).asc())
    return (
        report.where(F.col(trg.change).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col(trg.date).alias("Date"), "rank", F.col(trg.isin).alias("ISIN"), F.col(trg.change).alias("change_prev_closing_pct"))
    )


def top_volume_per_day(report: DataFrame, k: int = 10, trg: TargetRoles = TargetRoles()) -> DataFrame:
    """Per day, the ``k`` instruments with the highest traded volume; ties go
    to the smaller instrument id."""
    w = Window.partitionBy(trg.date).orderBy(F.col(trg.traded_volume).desc(), F.col(trg.isin).asc())
    return (
        report.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col(trg.date).alias("Date"), "rank", F.col(trg.isin).alias("ISIN"), F.col(trg.traded_volume).alias("daily_traded_volume"))
    )
