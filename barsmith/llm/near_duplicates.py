"""Groups of near-duplicate documents by min-max hashing.

1. Every text becomes a set of hashed five-word shingles. Under each of P
   random permutations both the smallest and the largest value are kept, which
   gives 2P signature values for P hash evaluations per shingle. Bands of
   ``rows`` values are the bucket keys. There are so many bands that two sets
   of the required similarity miss each other with a chance of one in a million
   at most: 36 bands of 7 for 0.85, 46 bands of 6 for 0.80.
2. Equal sets are one class from here on, named by their smallest id.
3. Classes that share a bucket form families (connected components over each
   bucket's smallest member), so no bucket is expanded into pairs.
4. Within a family, links are confirmed on the full sets. Linked sets differ in
   size by a factor of at most 1 / similarity, so classes meet only within cells
   of neighbouring sizes. Large cells are dealt into blocks of bounded size,
   each compared within itself and with a few leaders of the cell. That links
   most copies of one text. Members that are still apart but share a bucket are
   then compared block by block. A task returns a spanning forest of the links
   it finds, never all pairs.
5. Components of the confirmed links are the groups.

Defined results: documents without words have no shingles and are their own
group; rows without an id have no group and are kept; repeated rows are
returned repeatedly; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.shingles import mix, shingle_set
from barsmith.llm.worker_memory import give_back
from barsmith.session import new_work_dir
from barsmith.sources.tables import read_table

MISSED = 1e-6


def bands_needed(similarity: int, rows: int) -> int:
    """Bands of ``rows`` values that miss a pair of this similarity (percent) with a chance of at most ``MISSED``."""
    bands = math.ceil(math.log(MISSED) / math.log1p(-((similarity / 100) ** rows)))
    return bands + bands * rows % 2


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A bucket key per band from the minima and maxima under ``bands * rows / 2`` permutations."""
    count = bands * rows // 2
    multipliers = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    low, high = np.full(count, 2**64 - 1, np.uint64), np.zeros(count, np.uint64)
    for first in range(0, len(shingles), 2048):
        values = multipliers[:, None] * shingles[None, first : first + 2048]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    values = np.concatenate([low, high]).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for column in values.T:
        keys = mix(keys ^ column)
    return keys.view(np.int64)


def sketch(documents: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and bucket keys of every document."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([band_keys(s, bands, rows) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )
        give_back()

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(sketches, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def linked_forest(ids: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links between sets of the required similarity, as many as connect them."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    number = np.cumsum(np.append(False, values[1:] != values[:-1]))
    shared = np.zeros((len(sets), len(sets)), np.float64)
    width = 8192
    cuts = np.searchsorted(number, np.arange(0, number[-1] + 1 + width, width))
    for i, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
        has = np.zeros((len(sets), width), np.float32)
        has[owner[start:stop], number[start:stop] - i * width] = 1
        shared += has @ has.T
    together = shared.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - together
    linked = 100 * together >= similarity * union
    out, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        stack = [root] if waiting[root] else []
        waiting[root] = False
        while stack:
            node = stack.pop()
            near = np.flatnonzero(linked[node] & waiting)
            waiting[near] = False
            out += [(int(ids[node]), int(ids[other])) for other in near]
            stack += near.tolist()
    return out


def links_within(documents: DataFrame, tasks: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between the full sets of each task; ``tasks`` has node, component, cell, i and j."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = pa.array([shingle_set(text).tobytes() for text in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], data], ["places", "node", "shingles"])
        give_back()

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = linked_forest(rows["node"].to_numpy(), [np.frombuffer(s, np.uint64) for s in rows["shingles"]], similarity)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    places = tasks.groupBy(F.col("node").alias("doc_id")).agg(F.collect_list(F.struct("component", "cell", "i", "j")).alias("places"))
    path = new_work_dir(documents.sparkSession, "near-duplicate-tasks")
    places.write.parquet(path)
    # Of a stored table Spark knows the size: while the ids are few, other texts are not shuffled.
    places = documents.sparkSession.read.parquet(path)
    members = documents.join(places.select("doc_id"), "doc_id", "left_semi").join(places.hint("merge"), "doc_id")
    members = members.dropDuplicates(["doc_id"]).select("places", F.col("doc_id").alias("node"), "text")
    found = members.mapInArrow(sets, "places array<struct<component:long,cell:long,i:int,j:int>>, node long, shingles binary")
    dealt = found.select(F.explode("places").alias("place"), "node", "shingles").select("place.*", "node", "shingles")
    return dealt.groupBy("component", "cell", "i", "j").applyInPandas(links, "a long, b long")


def block_of(blocks: Column, salt: int = 0) -> Column:
    """One of ``blocks`` blocks for each node."""
    return F.pmod(F.xxhash64("node", F.lit(salt)), blocks).cast("int")


def leader_tasks(cells: DataFrame, block: int) -> DataFrame:
    """Tasks that compare each block of a cell (component, cell) within itself and with the cell's leaders.

    There are about a quarter as many leaders as a block has members, so the
    work grows with the cell and not with its square. A cell of one block is
    compared in full.
    """
    sizes = cells.groupBy("component", "cell").count().filter("count > 1")
    sizes = sizes.withColumn("blocks", F.ceil(F.col("count") / block).cast("int"))
    leads = block_of(F.ceil(F.col("count") * 4 / block), salt=1) == 0
    places = F.when(leads, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block_of(F.col("blocks"))))
    return cells.join(sizes, ["component", "cell"]).select("component", "cell", "node", F.explode(places).alias("i"), F.lit(0).alias("j"))


def remaining_tasks(cells: DataFrame, bands: DataFrame, block: int) -> DataFrame:
    """Tasks for the pairs that no link joins yet, given each member's ``label``, its component so far.

    Only members that share a bucket (``bands`` by node) with another label can
    have such a link. Those outside the largest label of their cell are
    compared with each other and with the rest, those inside it are not
    compared with each other again.
    """
    keys = bands.join(cells.select("node", "label").distinct(), "node").select("node", "label", F.explode("bands").alias("key"))
    mixed = keys.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("top")).filter("low < top")
    touching = cells.join(keys.join(mixed, "key").select("node").distinct(), "node")

    shares = touching.groupBy("component", "cell", "label").count()
    sizes = shares.groupBy("component", "cell").agg(F.sum("count").alias("all"), F.max(F.struct("count", "label")).alias("most"))
    sizes = sizes.withColumn("open", F.ceil((F.col("all") - F.col("most.count")) / block).cast("int")).filter("open > 0")
    sizes = sizes.withColumn("settled", F.ceil(F.col("most.count") / block).cast("int"))
    is_open = F.col("label") != F.col("most.label")
    own = F.when(is_open, block_of(F.col("open"))).otherwise(F.col("open") + block_of(F.col("settled")))
    last = F.col("open") - 1 + F.when(is_open, F.col("settled")).otherwise(0)
    dealt = touching.join(sizes, ["component", "cell"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return dealt.select("component", "cell", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def confirmed_groups(documents: DataFrame, families: DataFrame, sketches: DataFrame, similarity: int, block: int) -> DataFrame:
    """(node, component) by the links between members of each family (node, component), confirmed on the full sets."""
    size = F.floor(F.log("n_shingles") / -math.log(similarity / 100 - 1e-9))
    cells = families.join(sketches.select("node", size.alias("size")).distinct(), "node")
    cells = cells.select("component", "node", F.explode(F.array("size", F.col("size") - 1)).alias("cell")).distinct().checkpoint()
    groups = connected_components(links_within(documents, leader_tasks(cells, block), similarity))

    labels = groups.withColumnRenamed("component", "label")
    cells = cells.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    parted = cells.groupBy("component", "cell").agg(F.count("*").alias("count"), F.min("label").alias("low"), F.max("label").alias("top"))
    parted = parted.filter((F.col("count") > block) & (F.col("low") < F.col("top"))).select("component", "cell")
    cells = cells.join(parted, ["component", "cell"]).checkpoint()
    if cells.isEmpty():
        return groups
    more = links_within(documents, remaining_tasks(cells, sketches.select("node", "bands"), block), similarity)
    return connected_components(more.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicate_groups(documents: DataFrame, similarity: int = 85, rows: int = 7, block: int = 256) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their shingle sets have a similarity of at least
    ``similarity`` percent; component_id is the smallest id that links lead to, and the document
    of that id is the one kept.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "near-duplicates")
    sketch(documents, bands_needed(similarity, rows), rows).write.parquet(path)
    sketches = spark.read.parquet(path)

    classes = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    first = sketches.select(F.col("doc_id").alias("node"), "n_shingles", "bands").filter("n_shingles > 0").join(classes.select("node"), "node")
    keys = first.select("node", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).filter("top > hub")
    near = keys.join(hubs, "key").filter("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = confirmed_groups(documents.select("doc_id", "text"), connected_components(near), first, similarity, block)

    named = classes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    joined = sketches.drop("bands").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
