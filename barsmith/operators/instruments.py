"""What an instrument is called, from bars that spell it in several ways."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_isin(isin: Column) -> Column:
    """The ISIN without spaces around it, a-z written as A-Z."""
    return F.translate(F.trim(isin), ascii_lowercase, ascii_uppercase)


def most_frequent(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row a key with the most frequent non-null value of each column; ties
    go to the smallest text by code point, and a column without values is null.

    Equal rows are counted within each task before anything is shuffled, so a
    key with most of the rows costs no more than its different values.
    """
    counted = rows.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns]))
    votes = counted.select(key, "n", values.alias("v")).groupBy(key, "v.name", "v.value").agg(F.sum("n").alias("n"))
    best = {c: F.min_by("value", F.when((F.col("name") == c) & F.col("value").isNotNull(), F.struct(-F.col("n"), F.col("value")))) for c in columns}
    return votes.groupBy(key).agg(*[value.alias(c) for c, value in best.items()])
