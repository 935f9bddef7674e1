"""A Merkle manifest of a dataset: one root digest, and for every row a witness that proves the row is in it.

Rows of a group (a source) are the leaves of a tree, in the order of their ids;
every run of up to three neighbouring nodes becomes one node above, until one is
left, the group's subroot. Subroots, in the order of their groups, make a tree
in the same way, whose last node is the root. A node's digest is the SHA-256 of
the digests below it, all as lowercase hexadecimal text.

A witness holds what is needed to get from a leaf to the root: ``siblings``, the
digests beside it, level by level and left to right, and ``path``, two digits a
level: the node's place in its run and the length of the run. Witnesses grow as
leaves are appended (``OpenTree``): a leaf's witness is partial while its
subtree is open, and each run that is completed extends those of all leaves
below it.

Tasks append aligned blocks of 2,187 leaves, whose places in the group are
counted from range partitions, so a group of any size spreads over all tasks.
The roots of the blocks are then appended in the same way, block by block, until
one node a group is left. On the way down each block hands its own witness to
its leaves. No task holds more than one block.

Defined results: a null value counts as ``-`` in a leaf; rows of a null group
form a group of their own, the first; repeated rows are leaves of their own and
rows with one id are ordered by digest; all columns of the leaves are kept; an
empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.session import new_work_dir

RUN = 3
BLOCK_HEIGHT = 7
BLOCK = RUN**BLOCK_HEIGHT
WITNESS = [("siblings", pa.string()), ("path", pa.string()), ("subroot", pa.string())]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(leaf: Column, siblings: Column, path: Column) -> Column:
    """The root that a leaf's digest and its witness lead to; it differs from the manifest's if the leaf has changed."""
    start = F.struct(leaf.alias("node"), F.lit(1).alias("at"))

    def climb(below: Column, step: Column) -> Column:
        place, others = F.substring(step, 1, 1).cast("int"), F.substring(step, 2, 1).cast("int") - 1
        left, right = F.substring(siblings, below["at"], 64 * place), F.substring(siblings, below["at"] + 64 * place, 64 * (others - place))
        return F.struct(F.sha2(F.concat(left, below["node"], right).cast("binary"), 256).alias("node"), (below["at"] + 64 * others).alias("at"))

    return F.aggregate(F.regexp_extract_all(path, F.lit(".."), F.lit(0)), start, climb)["node"]


class OpenTree:
    """An append-only tree that keeps the witness of every leaf up to date."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, int, int]]] = [[]]
        self.siblings: list[list[str]] = []
        self.path: list[list[str]] = []

    def append(self, digest: str) -> None:
        leaf = len(self.siblings)
        self.siblings.append([])
        self.path.append([])
        self._add(0, (digest, leaf, leaf + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for place, (_, first, end) in enumerate(run):
            others, step = "".join(digests[:place] + digests[place + 1 :]), f"{place}{len(run)}"
            for leaf in range(first, end):
                self.siblings[leaf].append(others)
                self.path[leaf].append(step)
        self._add(level + 1, (sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def close(self, height: int) -> str:
        """Complete the open runs below ``height`` and return the digest there."""
        for level in range(height):
            if self.open[level]:
                self._complete(level)
        return self.open[height][0][0]


def _height(total: int) -> int:
    """Levels of a block in a group of ``total`` nodes: up to the subroot if there is no other block."""
    height = 0
    while height < BLOCK_HEIGHT and RUN**height < total:
        height += 1
    return height


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after the other, from rows sorted by group and block."""
    held, last = [], None
    for batch in batches:
        first = 0
        for key, rows in groupby(zip(batch.column("part").to_pylist(), batch.column("block").to_pylist())):
            n = sum(1 for _ in rows)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, n))
            first, last = first + n, key
    if held:
        yield pa.Table.from_batches(held)


def _append(block: pa.Table) -> tuple[OpenTree, str]:
    tree = OpenTree()
    for digest in block.column("digest").to_pylist():
        tree.append(digest)
    return tree, tree.close(_height(block.column("total")[0].as_py()))


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        group, number, total = (block.column(name)[0].as_py() for name in ("part", "block", "total"))
        row = {"part": group, "place": number, "total": -(-total // BLOCK), "digest": _append(block)[1]}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.string()), ("place", pa.int64()), ("total", pa.int64()), ("digest", pa.string())]))


def _hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's witness: its own within the block, then the block's, which comes as the block's first row."""
    for block in _blocks(batches):
        above, nodes = block.slice(0, 1).to_pylist()[0], block.slice(1)
        tree, _ = _append(nodes)
        columns = [
            pa.array(["".join(s) + above["siblings"] for s in tree.siblings], pa.string()),
            pa.array(["".join(p) + above["path"] for p in tree.path], pa.string()),
            pa.array([above["subroot"]] * len(nodes), pa.string()),
        ]
        kept = nodes.select(["part", "place", "row"])
        for (name, _), column in zip(WITNESS, columns):
            kept = kept.append_column(name, column)
        yield from kept.to_batches(max_chunksize=4096)


def _numbered(leaves: DataFrame, path: str) -> DataFrame:
    """Leaves (part, id, digest, row) with their place in their group and the group's size."""
    spark, order = leaves.sparkSession, ["part", "id", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")).write.parquet(path)
    stored = spark.read.parquet(path)
    # One row for each group in each range partition.
    pieces = stored.groupBy("task", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("part").orderBy("task")
    pieces = pieces.select(
        F.col("task").alias("piece_task"), F.col("part").alias("piece_part"),
        (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("part")).alias("total"),
    )
    same = (F.col("task") == F.col("piece_task")) & F.col("part").eqNullSafe(F.col("piece_part"))
    return stored.join(pieces, same).select("part", (F.col("at") + F.col("shift")).alias("place"), "total", "digest", "row")


def _sorted_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("part", "block").sortWithinPartitions("part", "block", F.col("place").asc_nulls_first())


def _climb(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes and, above them, the roots of their blocks, until each group has one node."""
    levels, spark = [nodes], nodes.sparkSession
    while (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        lower = levels[-1].select("part", F.floor(F.col("place") / BLOCK).alias("block"), "place", "total", "digest")
        path = f"{folder}/level{len(levels)}"
        _sorted_blocks(lower).mapInArrow(_block_roots, "part string, place long, total long, digest string").write.parquet(path)
        levels.append(spark.read.parquet(path))
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Witnesses of the lowest nodes, from those of each group's last node (part, place, siblings, path, subroot)."""
    for nodes in reversed(levels[:-1]):
        if "row" not in nodes.columns:
            nodes = nodes.withColumn("row", F.lit(None).cast("boolean"))
        lower = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
        heads = above.select("part", F.col("place").alias("block"), "siblings", "path", "subroot")
        row_type = nodes.schema["row"].dataType
        out = T.StructType([T.StructField("part", T.StringType()), T.StructField("place", T.LongType()), T.StructField("row", row_type)])
        for name, _ in WITNESS:
            out = out.add(name, T.StringType())
        above = _sorted_blocks(lower.unionByName(heads, allowMissingColumns=True)).mapInArrow(_hand_down, out)
    return above


def attach_witnesses(leaves: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """All columns of ``leaves``, with ``subroot``, ``root``, ``siblings`` and ``path``.

    ``digest`` names the column with the rows' digests, ``group`` that of their
    groups and ``order`` that of the ids that order them.
    """
    spark = leaves.sparkSession
    folder = new_work_dir(spark, "manifest")
    named = leaves.select(F.col(group).cast("string").alias("part"), F.col(order).alias("id"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    rows = _climb(_numbered(named, f"{folder}/leaves"), f"{folder}/groups")
    subroots = rows[-1].select(F.lit("").alias("part"), F.col("part").alias("id"), "digest", F.struct("part", "digest").alias("row"))
    groups = _climb(_numbered(subroots, f"{folder}/subroots"), f"{folder}/root")
    top = groups[-1].select("digest").first()
    last = groups[-1].select("part", "place", F.lit("").alias("siblings"), F.lit("").alias("path"), F.lit("").alias("subroot"), *(["row"] if len(groups) == 1 else []))
    proofs = _descend(groups, last).select(F.col("row.part").alias("part"), F.lit(0).cast("long").alias("place"), "siblings", "path", F.col("row.digest").alias("subroot"))
    if len(rows) == 1:  # no group has a second row
        single = rows[0].select("part", "row")
        found = single.join(proofs.withColumnRenamed("part", "proof_part"), F.col("part").eqNullSafe(F.col("proof_part")))
    else:
        found = _descend(rows, proofs)
    return found.select("row.*", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "siblings", "path")


def document_leaves(text: Column | None = None) -> Column:
    """The digest of a stored document's row, or of that row with another text."""
    return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col("text") if text is None else text)
