"""Connected components of a graph held as a table of links.

Alternates two steps until nothing changes (large-star and small-star): every
node passes the smallest node it knows to its larger neighbours, then to its
smaller ones. The number of links never grows, and a node with very many
neighbours only contributes one minimum per task to the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node."""
    checkpoint_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    state = None
    while state != (state := tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
