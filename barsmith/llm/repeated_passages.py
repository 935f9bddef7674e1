"""Remove passages that already occur in an earlier document.

A byte goes if a string of 50 bytes that covers it also starts in a document
with a smaller id. Repeats are found by a run-compressed index (``run_index``)
over the parts of the corpus that can repeat at all:

1. Every string of 50 bytes has an anchor, the smallest hash among its
   substrings of 20 bytes. Equal strings have equal anchors. Neighbouring
   strings mostly share theirs and stay together as one piece of text.
2. Tasks that gather the anchors by hash find those of two or more documents.
   Only pieces with such an anchor go on.
3. Equal pieces are merged, keeping the smallest id that has them: a piece is
   a repeat in every other document.
4. Merged pieces with the same anchor meet in one task. A piece that is the only
   one left with its anchor has no other text to be held against. Of the others,
   the stretches whose strings have a hash that occurs again are indexed and
   streamed through the index. The match at each position names the first
   document that has those 50 bytes.
5. An anchor at the edge of a very common passage has a different piece in every
   document, too many for one task. Those pieces are taken apart into their
   strings of 50 bytes, and a grouped minimum names the first document of each.
6. What was found is put back onto the documents.

No step holds more than a bounded part of the corpus, and copies of a very
common passage are merged before they are shuffled.

Defined results: null and empty texts have nothing to remove; documents without
an id are left whole and do not count as earlier ones; ids are taken to be
unique, and repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.run_index import RunIndex
from barsmith.llm.shingles import BASE, mix, powers
from barsmith.session import new_work_dir
from barsmith.sinks import storage
from barsmith.sources.tables import read_table

WIDTH, ANCHOR = 50, 20
BYTES = np.random.default_rng(20240302).integers(1, 2**64, 256, dtype=np.uint64)
PORTION = 4 << 20
SEPARATOR = b"\xff"  # a byte that UTF-8 never uses


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes that start at each position."""
    size = 1 << max(16, len(data).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(size, BASE)[: len(data)])])
    return mix((sums[width:] - sums[:-width]) * powers(size, pow(BASE, -1, 2**64))[: len(data) - width + 1])


def pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of each piece: neighbouring 50-byte strings with the same anchor."""
    count = len(text) - WIDTH + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _hashes(np.frombuffer(text, np.uint8), ANCHOR)
    reach, span = 1, WIDTH - ANCHOR + 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < span:
        least = np.minimum(least[: reach - span], least[span - reach :])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[starts], starts, np.append(starts[1:], count) + WIDTH - 1


def _portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches of a bounded number of bytes (or one row)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.append(np.flatnonzero(np.diff(ends // PORTION, prepend=0)), [0, len(ends)]))
        for start, stop in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, stop - start)


def _pack(anchors: np.ndarray) -> bytes:
    """The upper six bytes of every anchor. They tell those of a shard apart; a rare mix-up only costs a look."""
    return np.ascontiguousarray(anchors)[:, None].view(np.uint8)[:, 2:].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def common_anchors(documents: DataFrame, shards: int, buckets: int) -> DataFrame:
    """(doc_id, known) for every document that shares anchors with another one: those anchors, packed.

    Tasks hold the anchors of one of ``shards``, then those of one of ``buckets`` of documents.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, "text"):
            found = [np.unique(pieces(text)[0]) for text in pc.cast(batch.column("text"), pa.binary()).to_pylist()]
            anchors = np.concatenate(found)
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            shard = (anchors % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            anchors, owner = anchors[order], owner[order]
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            ids = batch.column("doc_id").to_numpy()
            rows = []
            for number, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
                if stop > start:
                    own, counts = np.unique(owner[start:stop], return_counts=True)
                    rows.append((number, ids[own].tobytes(), counts.astype("<u4").tobytes(), _pack(anchors[start:stop])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(4)], ["shard", "ids", "counts", "anchors"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids.append(np.repeat(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], "<u4")))
            anchors.append(_unpack(row["anchors"]))
        id_of, anchor = np.concatenate(ids), np.concatenate(anchors)
        order = np.argsort(anchor)
        id_of, anchor = id_of[order], anchor[order]
        if not len(anchor):
            return
        heads = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        several = np.minimum.reduceat(id_of, heads) != np.maximum.reduceat(id_of, heads)
        shared = np.repeat(several, np.diff(np.append(heads, len(anchor))))
        id_of, anchor = id_of[shared], anchor[shared]
        bucket = (mix(id_of.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(n, order[a:b]) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([n for n, _ in rows], pa.int32()),
                pa.array([id_of[own].tobytes() for _, own in rows], pa.binary()),
                pa.array([_pack(anchor[own]) for _, own in rows], pa.binary()),
            ],
            ["bucket", "ids", "anchors"],
        )

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [row for batch in batches for row in batch.to_pylist()]
        if not held:
            return
        id_of = np.frombuffer(b"".join(row["ids"] for row in held), np.int64)
        order = np.argsort(id_of, kind="stable")
        id_of, anchor = id_of[order], _unpack(b"".join(row["anchors"] for row in held))[order]
        starts = np.flatnonzero(np.append(True, id_of[1:] != id_of[:-1]))
        ends = np.append(starts[1:], len(id_of))
        for first in range(0, len(starts), 4096):
            some = slice(first, first + 4096)
            known = [_pack(anchor[a:b]) for a, b in zip(starts[some], ends[some])]
            yield pa.RecordBatch.from_arrays([pa.array(id_of[starts[some]]), pa.array(known, pa.binary())], ["doc_id", "known"])

    asked = documents.mapInArrow(gather, "shard int, ids binary, counts binary, anchors binary")
    found = asked.repartition("shard").mapInArrow(compare, "bucket int, ids binary, anchors binary")
    return found.repartition("bucket").mapInArrow(by_document, "doc_id long, known binary")


def shared_pieces(documents: DataFrame, common: DataFrame) -> DataFrame:
    """Every piece with a common anchor: anchor, digest (of the piece), doc_id, start, piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, "text"):
            out: list[tuple] = [[], [], [], [], []]
            for doc_id, text, known in zip(*(column.to_pylist() for column in batch.columns)):
                data = text.encode()
                anchors, starts, ends = pieces(data)
                short = anchors & np.uint64(0xFFFFFFFFFFFF0000)
                keep = np.isin(short, _unpack(known))
                texts = [data[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]
                for column, values in zip(
                    out, (anchors[keep].view(np.int64).tolist(), map(xxhash.xxh3_64_intdigest, texts), [doc_id] * len(texts), starts[keep].tolist(), texts)
                ):
                    column.extend(values)
            digests = np.array(out[1], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(digests), pa.array(out[2], pa.int64()), pa.array(out[3], pa.int32()), pa.array(out[4], pa.binary())],
                ["anchor", "digest", "doc_id", "start", "piece"],
            )

    rows = documents.join(common, "doc_id").select("doc_id", "text", "known")
    return rows.mapInArrow(cut, "anchor long, digest long, doc_id long, start int, piece binary")


def earlier_strings(data: np.ndarray, begins: np.ndarray, stops: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each position whether the string of 50 bytes there also belongs to a smaller owner.

    The strings lie in the pieces ``data[begins:stops]``, each followed by a
    separator. Only stretches of strings whose hash occurs again are indexed.
    """
    change = np.zeros(len(data) + 1, np.int8)
    change[begins], change[stops - WIDTH + 1] = 1, -1
    at = np.flatnonzero(np.cumsum(change, dtype=np.int8))
    hashes = _hashes(data, WIDTH)[at]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    at = np.sort(at[order[np.append(False, same) | np.append(same, False)]])
    earlier = np.zeros(len(data), bool)
    if not len(at):
        return earlier
    heads = np.flatnonzero(np.append(True, np.diff(at) > 1))
    sizes = np.diff(np.append(heads, len(at))) + WIDTH  # with the separator
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1]) + np.repeat(at[heads] - ends + sizes, sizes)
    stretches, own = data[place], owners[place]
    stretches[ends - 1] = SEPARATOR[0]
    earlier[place[RunIndex(stretches, own, WIDTH).first_owners(ends - sizes, ends - 1) < own]] = True
    return earlier


def find_repeats(merged: DataFrame) -> DataFrame:
    """For each merged piece (anchor, digest, first, piece) the stretches that documents before ``first`` hold.

    ``repeats`` lists start and end of each stretch in turn.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks().sort_by("anchor")
        anchor = rows["anchor"].to_numpy()
        alone = np.append(True, anchor[1:] != anchor[:-1]) & np.append(anchor[1:] != anchor[:-1], True)
        for batch in rows.filter(pa.array(alone)).drop_columns("piece").to_batches():
            none = pa.array([[]] * len(batch), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, none], ["anchor", "digest", "first", "repeats"])
        rows, anchor = rows.filter(pa.array(~alone)).combine_chunks(), anchor[~alone]
        if not len(anchor):
            return
        ends = np.cumsum(pc.binary_length(rows["piece"]).to_numpy().astype(np.int64) + 1)
        # Pieces of one anchor stay together; an index covers about two million bytes.
        group = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        cuts = group[np.flatnonzero(np.append(True, np.diff(ends[group] // (PORTION // 2)) > 0))]
        for start, stop in zip(cuts, np.append(cuts[1:], len(anchor))):
            part = rows.slice(start, stop - start)
            texts, first = part["piece"].to_pylist(), part["first"].to_numpy()
            data = np.frombuffer(b"".join(text + SEPARATOR for text in texts), np.uint8)
            stops = ends[start:stop] - (ends[start - 1] if start else 0) - 1
            begins = np.append(0, stops[:-1] + 1)
            owners = np.repeat(first, stops - begins + 1)
            earlier = np.append(False, earlier_strings(data, begins, stops, owners))
            edges = np.flatnonzero(earlier[1:] != earlier[:-1])
            froms, tos = edges[::2], np.append(edges, len(data))[1::2][: len(edges[::2])] + WIDTH - 1
            piece = np.searchsorted(begins, froms, side="right") - 1
            spans = np.stack([froms - begins[piece], tos - begins[piece]], axis=1).ravel()
            offsets = 2 * np.searchsorted(piece, np.arange(len(texts) + 1))
            repeats = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(spans, pa.int32()))
            columns = [part[name].combine_chunks() for name in ("anchor", "digest", "first")]
            yield pa.RecordBatch.from_arrays([*columns, repeats], ["anchor", "digest", "first", "repeats"])

    return merged.repartition("anchor").mapInArrow(search, "anchor long, digest long, first long, repeats array<int>")


def find_crowded_repeats(merged: DataFrame, path: str) -> DataFrame:
    """The same as ``find_repeats``, string by string, so that no task needs all pieces of an anchor; ``path`` takes the strings."""
    starts = F.sequence(F.lit(0), F.octet_length("piece") - WIDTH)
    strings = merged.select("*", F.explode(starts).alias("at")).withColumn("string", F.expr(f"substring(piece, at + 1, {WIDTH})"))
    strings.drop("piece").write.option("compression", "zstd").parquet(path)
    strings = merged.sparkSession.read.parquet(path)
    earliest = strings.groupBy("string").agg(F.min("first").alias("least"), F.max("first").alias("most")).filter("least < most")
    span = F.when(F.col("first") > F.col("least"), F.array(F.col("at"), F.col("at") + WIDTH))
    marked = strings.join(earliest, "string", "left").groupBy("anchor", "digest")
    return marked.agg(F.min("first").alias("first"), F.flatten(F.collect_list(span)).alias("repeats"))


@contextmanager
def _released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of what is written meanwhile do not stay on the executors' disks."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def remove_repeats(documents: DataFrame, crowd: int = 2 * PORTION) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes that stay) of every document.

    Pieces of one anchor are indexed together if they have at most ``crowd`` bytes.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "repeated-passages")
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = rows.filter("doc_id is not null")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _released_shuffles(spark):
        shared_pieces(known, common_anchors(known, 4 * tasks, tasks)).write.option("compression", "zstd").parquet(f"{path}/pieces")
    found = spark.read.parquet(f"{path}/pieces")
    # Stored before they are dealt out by anchor, so that the shuffle files of both steps are not kept at once.
    with _released_shuffles(spark):
        merged = found.groupBy("anchor", "digest").agg(F.min("doc_id").alias("first"), F.any_value("piece").alias("piece"))
        merged.write.option("compression", "zstd").parquet(f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")
    with _released_shuffles(spark):
        sizes = merged.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("size"))
        sizes.filter(F.col("size") > crowd).select("anchor").write.parquet(f"{path}/crowded")
    # One row for every ``crowd`` bytes of pieces at most.
    crowded = F.broadcast(spark.read.parquet(f"{path}/crowded"))

    with _released_shuffles(spark):
        find_repeats(merged.join(crowded, "anchor", "left_anti")).write.parquet(f"{path}/repeats")
        if not crowded.isEmpty():
            find_crowded_repeats(merged.join(crowded, "anchor", "left_semi"), f"{path}/strings").write.mode("append").parquet(f"{path}/repeats")
    storage.delete_own(spark, f"{path}/merged")

    places = found.select("anchor", "digest", "doc_id", "start", F.octet_length("piece").alias("length"))
    repeats = places.join(spark.read.parquet(f"{path}/repeats"), ["anchor", "digest"])
    spans = F.when(F.col("doc_id") > F.col("first"), F.array(F.lit(0), F.col("length"))).otherwise(F.col("repeats"))
    moved = F.transform(spans, lambda at: at + F.col("start"))
    marks = repeats.select("doc_id", moved.alias("spans")).filter("size(spans) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    with _released_shuffles(spark):
        marks.write.parquet(f"{path}/marks")
    storage.delete_own(spark, f"{path}/pieces")  # before the texts are shuffled once more
    marks = spark.read.parquet(f"{path}/marks")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, "text"):
            out = []
            for doc_id, text, marked in zip(*(column.to_pylist() for column in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                ends = np.array(marked or [], np.int64).reshape(-1, 2)
                np.add.at(change, ends[:, 0], 1)
                np.add.at(change, ends[:, 1], -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((doc_id, len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return rows.join(marks, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document repeats an earlier one, and a checksum of the rest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
