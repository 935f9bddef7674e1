"""A prefix trie of conversations: which openings they share, and what sharing them saves.

Each distinct sequence of first turns is a node. Processing a shared opening
once instead of once a conversation saves its text for all members but one.

1. Each conversation becomes a path, one 16-byte digest a turn, and paths are
   range-partitioned and sorted together with the ids. A very common
   conversation spreads over as many tasks as its copies need.
2. A task cuts its sorted paths into shards of bounded size. It gives the turns
   of a shard dictionary ids and puts the paths into a ternary search tree, the
   median first and then the medians of both halves, which keeps the tree flat.
   A walk without recursion then adds up members, leaves and savings.
3. Only nodes on the first or the last path of a shard can go on in another
   one. Those boundary nodes, a few a shard, are merged in order by one task
   that holds a single path at a time.

Defined results: a null role or text counts as empty; a conversation without
turns is a member of the root only; repeated ids are members of their own;
conversations without an id take no part; other columns are ignored; an empty
table has no nodes. A conversation has to fit into a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.session import new_work_dir

DIGEST = 16
COUNTS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODE = f"{COUNTS}, ends_sha256 string, parent_conv_id long, shard long, parent_place long, place long, turn binary, n_bytes long, ends string"
MERGED = f"{COUNTS}, ends_sha256 string, shard long, parent_place long, places array<struct<shard:long,place:long>>"


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row a conversation (conv_id, turns) from one row a turn, in the order of ``turn``, nulls first."""
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(filled)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def _medians_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle, then the middles of both halves, and so on."""
    ranges = [(0, n)]
    while ranges:
        halves = []
        for first, end in ranges:
            if first < end:
                middle = (first + end) // 2
                yield middle
                halves += [(first, middle), (middle + 1, end)]
        ranges = halves


class TernaryTree:
    """Paths of turn ids; node 0 is the root. ``low`` and ``high`` lead to siblings, ``middle`` to the children."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.low, self.middle, self.high = [-1], [-1], [-1]

    def _new(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        for column in (self.low, self.middle, self.high):
            column.append(-1)
        return len(self.turn) - 1

    def insert(self, path: list[int]) -> int:
        """Add a path and return its last node."""
        node = 0
        for turn in path:
            links, at = self.middle, node
            while links[at] >= 0:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.low if turn < self.turn[at] else self.high
            else:
                links[at] = at = self._new(turn, node)
            node = at
        return node

    def walk(self) -> list[int]:
        """All nodes, each after its parent."""
        order, waiting = [], [0]
        while waiting:
            node = waiting.pop()
            order.append(node)
            waiting += [n for n in (self.low[node], self.high[node], self.middle[node]) if n >= 0]
        return order

    def path_to(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = []
        while node >= 0:
            nodes.append(node)
            node = self.parent[node]
        return nodes[::-1]


def _shard_nodes(rows: list[tuple[bytes, list[int], int]], shard: int) -> list[dict]:
    """Nodes of one shard's sorted conversations (path, bytes of each turn, id).

    A node inside the shard is complete. One on the first or last path has a
    ``place`` in the order of those paths, and counts only what is complete below it.
    """
    n_bytes = {path[i * DIGEST : (i + 1) * DIGEST]: size for path, sizes, _ in rows for i, size in enumerate(sizes)}
    digests = sorted(n_bytes)
    number = {digest: i for i, digest in enumerate(digests)}
    groups = [(path, [i for *_, i in same]) for path, same in groupby(rows, key=lambda row: row[0])]
    tree, ends, last = TernaryTree(), {}, {}
    for at in _medians_first(len(groups)):
        path, ids = groups[at]
        last[at] = tree.insert([number[path[i : i + DIGEST]] for i in range(0, len(path), DIGEST)])
        ends[last[at]] = ids
    place = {node: i for i, node in enumerate(dict.fromkeys(tree.path_to(last[0]) + tree.path_to(last[len(groups) - 1])))}

    size = len(tree.turn)
    members, least, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    order = tree.walk()
    for node in reversed(order):
        ids, above = ends.get(node, []), tree.parent[node]
        members[node] += len(ids)
        least[node] = min(i for i in (least[node], *ids[:1]) if i is not None)
        if above >= 0:
            members[above] += members[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
        if node not in place:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * n_bytes[digests[tree.turn[node]]]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    found = []
    for node in order:
        above, joined = tree.parent[node], ",".join(map(str, ends.get(node, [])))
        row = {
            "conv_id": least[node], "depth": tree.depth[node], "n_convs": members[node], "n_children": children[node],
            "n_leaves": leaves[node], "saved_tokens": saved[node], "shard": shard, "parent_place": place.get(above),
        }
        if node in place:
            digest = digests[tree.turn[node]] if node else b""
            row |= {"place": place[node], "turn": digest, "n_bytes": n_bytes.get(digest, 0), "ends": joined}
        else:
            row |= {"ends_sha256": sha256(joined.encode()).hexdigest(), "parent_conv_id": None if above in place else least[above]}
        found.append(row)
    return found


def _merge(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Complete boundary nodes from those of every shard, in order. Nodes of the path at hand are open."""
    open_nodes: list[dict] = []
    done: list[dict] = []

    def close(depth: int) -> None:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            node["n_leaves"] += not node["n_children"]
            node["saved_tokens"] += (node["n_convs"] - 1) * node["n_bytes"]
            node["ends_sha256"] = node["hash"].hexdigest()
            if open_nodes:
                above = open_nodes[-1]
                above["n_children"] += 1
                above["n_leaves"] += node["n_leaves"]
                above["saved_tokens"] += node["saved_tokens"]
                node["shard"], node["parent_place"] = above["places"][0]["shard"], above["places"][0]["place"]
            done.append({name: node.get(name) for name in schema.names})

    for batch in batches:
        for row in batch.to_pylist():
            depth, place = row["depth"], {"shard": row.pop("shard"), "place": row.pop("place")}
            if depth < len(open_nodes) and open_nodes[depth]["turn"] == row["turn"]:
                node = open_nodes[depth]
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node["places"].append(place)
            else:
                close(depth)
                node = row | {"places": [place], "hash": sha256(), "any": False, "parent_place": None}
                open_nodes.append(node)
            if row["ends"]:
                node["hash"].update(("," * node["any"] + row["ends"]).encode())
                node["any"] = True
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done.clear()
    close(0)
    yield pa.RecordBatch.from_pylist(done, schema)


def prefix_trie(conversations: DataFrame, shard_turns: int = 100_000) -> DataFrame:
    """Nodes of the trie of ``conversations`` (conv_id, turns: an array of role and text).

    A node is named by its smallest member and its depth: conv_id, depth,
    parent_conv_id (the parent's smallest member), n_convs (members), n_children,
    n_leaves (in its subtree), saved_tokens (in bytes of text, for its subtree) and
    ends_sha256 (of the ids, in order, of the members that end here).
    """
    spark = conversations.sparkSession
    path = new_work_dir(spark, "conversation-trie")

    def digest(turn):
        role, text = (F.coalesce(turn[name].cast("string"), F.lit("")) for name in ("role", "text"))
        return F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), F.lit(2 * DIGEST))

    turns = F.coalesce("turns", F.array())
    paths = conversations.where("conv_id is not null").select(
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"].cast("string")), F.lit(0))).alias("sizes"),
        F.col("conv_id").cast("long").alias("conv_id"),
    )
    node_schema, merged_schema = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (NODE, MERGED))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, shard = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("path", "sizes", "conv_id"))):
                held.append(row)
                waiting += 1 + len(row[1])
                if waiting >= shard_turns:
                    yield pa.RecordBatch.from_pylist(_shard_nodes(held, shard), node_schema)
                    held, waiting, shard = [], 0, shard + 1
        if held:
            yield pa.RecordBatch.from_pylist(_shard_nodes(held, shard), node_schema)

    placed = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    placed.mapInArrow(shards, NODE).write.parquet(path)
    nodes = spark.read.parquet(path)

    boundary = nodes.where("place is not null").drop("ends_sha256", "parent_conv_id", "parent_place")
    merged_path = f"{path}-merged"
    boundary.repartition(1).sortWithinPartitions("shard", "place").mapInArrow(lambda b: _merge(b, merged_schema), MERGED).write.parquet(merged_path)
    merged = spark.read.parquet(merged_path)

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inside = nodes.where("place is null")
    below = inside.where("parent_place is not null").drop("parent_conv_id").unionByName(merged.where("depth > 0").drop("places"), allowMissingColumns=True)
    parents = merged.select(F.col("conv_id").alias("parent_conv_id"), F.inline("places").alias("shard", "parent_place"))
    root = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    known = inside.where("parent_place is null").select(names).unionByName(root.select(names))
    return known.unionByName(below.join(parents, ["shard", "parent_place"]).select(names))

