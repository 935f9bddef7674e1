"""Mix sources to target weights, never more than one block off.

Each source's documents are cut into blocks of equal volume. A source with
weight w (its share of all weights) may release its b-th block, counted from
0, at slot floor(b / w) and must have it placed before slot ceil((b + 1) / w).
Filling every slot with the released block of the earliest deadline meets all
deadlines (Pfair scheduling on one resource), so after any number of slots each
source has had its exact share to within less than one block. A document is
never split: one that is longer than a block stands where it begins, and its
source is ahead by the document's length until its next blocks are due.

Weights are whole numbers with sum U, so the schedule repeats after U slots.
One period is worked out once from the weights alone, and every block finds its
slot by arithmetic and a join with that small table. Positions within a source
are running sums in two levels: over about sqrt(n) buckets by hash, then inside
each bucket, so a source with most of the documents is spread over many tasks.

Every document is placed once. When a source runs out its slots stay empty and
the others go on in their proportions.

Defined results: a null source counts as the source ''; null and empty texts
have no volume and share the place of what follows; repeated rows are placed
separately; ties in the hash order go by doc_id, then size; all input columns
are returned, except that existing columns named like the schedule's are replaced.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.sources.tables import read_table

# The web crawl gives a fifth of the mix, every curated source the same share of the rest.
CORPUS_WEIGHTS = {"src0": 5}


def one_period(units: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, its block, slot) of one period of sum(units) slots, by earliest deadline first."""
    total = sum(units.values())
    starts = sorted((b * total // u, -(-(b + 1) * total // u), source, b) for source, u in units.items() for b in range(u))
    ready: list[tuple[int, str, int]] = []
    placed, following = [], 0
    for slot in range(total):
        while following < len(starts) and starts[following][0] <= slot:
            _, deadline, source, block = starts[following]
            heapq.heappush(ready, (deadline, source, block))
            following += 1
        _, source, block = heapq.heappop(ready)
        placed.append((source, block, slot))
    return placed


def mix_sources(
    documents: DataFrame,
    weights: dict[str, int],
    other: int = 1,
    block_chars: int = 100_000,
    most_units: int = 100_000,
    size: str | None = None,
) -> DataFrame:
    """The documents with their place in the mix.

    Reads doc_id, source and text, or the column ``size`` with its length. ``weights`` gives whole-number weights by
    source and ``other`` that of every source it does not name; their sum may
    be ``most_units`` at most, which bounds the period's table. Adds block,
    release, deadline, slot and offset (characters of the source before the
    document); the mix is the order by slot, then offset.
    """
    spark = documents.sparkSession
    added = ["block", "release", "deadline", "slot", "offset"]
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    present = [r.source for r in documents.select(source.alias("source")).distinct().limit(most_units + 1).collect()]
    units = {name: weights.get(name, other) for name in present}
    if sum(units.values()) > most_units or any(u < 1 for u in units.values()):
        raise ValueError(f"weights must be positive and add up to {most_units} at most")
    total = sum(units.values())
    slots = F.broadcast(spark.createDataFrame(one_period(units), "_source string, _turn long, _slot long"))
    shares = F.broadcast(spark.createDataFrame(list(units.items()), "_source string, _units long"))

    buckets = max(1, math.isqrt(documents.count()))
    order = F.xxhash64("doc_id")
    kept = [c for c in documents.columns if c not in added]
    # The documents' own columns travel as one, so that no helper column can clash with them.
    sized = documents.select(
        F.struct(*kept).alias("row"),
        source.alias("_source"),
        F.pmod(order, F.lit(buckets)).alias("_bucket"),
        F.coalesce(F.col(size) if size else F.length("text"), F.lit(0)).cast("long").alias("_size"),
    )
    order = F.xxhash64("row.doc_id")
    keys = ["_source", "_bucket"]
    sums = sized.groupBy(*keys).agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(order, "row.doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(sums, keys).withColumn("offset", F.col("_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    placed = placed.withColumn("block", F.expr(f"offset div {block_chars}"))
    placed = placed.join(shares, "_source").withColumn("_turn", F.col("block") % F.col("_units"))
    placed = placed.join(slots, ["_source", "_turn"])
    return placed.select(
        "row.*",
        "block",
        F.expr(f"block * {total} div _units").alias("release"),
        F.expr(f"((block + 1) * {total} + _units - 1) div _units").alias("deadline"),
        F.expr(f"(block div _units) * {total} + _slot").alias("slot"),
        "offset",
    )


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every stored document in the training mix."""
    documents = read_table(spark, tables_dir, "documents")
    sized = documents.withColumn("size", F.length("text")).drop("text")  # texts need not be shuffled
    return mix_sources(sized, CORPUS_WEIGHTS, size="size").drop("size")
