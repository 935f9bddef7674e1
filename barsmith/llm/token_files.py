"""Token ids of a corpus as compressed files with random access.

Documents are written in ascending id order, or another order on request. Each range of ids is one part,
whose documents fill shards of about ``shard_ids`` ids; a document is never
split. A shard is one row of a Parquet dataset:

* part, shard, before: its place, and the ids of its part before it,
* doc_ids, doc_lengths: which documents it holds and their numbers of ids,
* rules, rule_lengths, base, symbols: its ids as a Re-Pair grammar
  (see ``repair_grammar``); 24-bit symbols are stored as a plane of low
  16-bit words and one of high bytes, which compress well.

Parts are found by sampled id ranges, so no machine holds more than a shard,
and a lost task writes its shards again from the same rows.

Defined results: null and empty texts consist of the end id alone; documents
without an id come first; repeated rows are written repeatedly, in the order
of their texts; other columns are ignored; an empty table gives no shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.repair_grammar import Grammar, compress
from barsmith.llm.word_encoder import default_tokenizer_path, load_encoder
from barsmith.llm.worker_memory import give_back, small_batches
from barsmith.session import new_work_dir
from barsmith.sources.tables import read_table

SHARD = (
    "part int, shard int, before long, n_ids long, doc_ids array<long>, doc_lengths array<int>, "
    "base int, rules binary, rule_lengths binary, symbols binary"
)


def _pack(symbols: np.ndarray) -> bytes:
    return symbols.astype("<u2").tobytes() + (symbols >> 16).astype("u1").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    n = len(data) // 3
    return np.frombuffer(data, "<u2", n).astype(np.uint32) | np.frombuffer(data, "u1", n, 2 * n).astype(np.uint32) << 16


def read_grammar(shard: dict) -> Grammar:
    """The grammar stored in a shard's row."""
    rules = _unpack(shard["rules"]).reshape(-1, 2)
    return Grammar(shard["base"], rules, np.frombuffer(shard["rule_lengths"], "<u4"), _unpack(shard["symbols"]))


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, shard_ids: int = 1 << 20, order: tuple[str, ...] = ("doc_id", "text"), max_words: int = 400_000) -> None:
    """Encode every document, append ``end_id``, and write the shards to ``path``, in the order of the columns ``order``.

    Each worker remembers the ids of ``max_words`` words, which take about 200 bytes each.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_encoder(tokenizer_path, max_words), TaskContext.get().partitionId()
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        number = before = waiting = 0

        def finished() -> pa.RecordBatch:
            nonlocal held, number, before, waiting
            sizes, ids = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
            last = np.zeros(len(ids), bool)
            last[np.cumsum(sizes) - 1] = True
            grammar = compress(ids, last)
            row = {
                "part": part, "shard": number, "before": before, "n_ids": len(ids),
                "doc_ids": [i for h in held for i in h[0]], "doc_lengths": sizes.astype(np.int32), "base": grammar.base,
                "rules": _pack(grammar.rules.ravel()), "rule_lengths": grammar.lengths.astype("<u4").tobytes(), "symbols": _pack(grammar.symbols),
            }
            held, number, before, waiting = [], number + 1, before + len(ids), 0
            return pa.RecordBatch.from_pylist([row], schema=SCHEMA)

        for batch in small_batches(batches):
            ids, sizes = encoder.ids_of(pc.fill_null(batch.column("text"), "").to_pylist())
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            held.append((batch.column("doc_id").to_pylist(), sizes + 1, ids))
            waiting += len(ids)
            if waiting >= shard_ids:
                yield finished()
                encoder.tidy()
                give_back()
        if held:
            yield finished()
        give_back()

    keys = [F.col(column).alias(f"key{i}") for i, column in enumerate(order)]
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *(k for k, c in zip(keys, order) if c != "text"))
    by = ["text" if column == "text" else f"key{i}" for i, column in enumerate(order)]
    placed = rows.repartitionByRange(*[column for column in by if column != "text"]).sortWithinPartitions(*by)
    placed.select("doc_id", "text").mapInArrow(shards, SHARD).write.parquet(path)


SCHEMA = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int32())), ("base", pa.int32())]
    + [("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start (ids before it), n_tokens, ids_crc32 and ids as little-endian bytes."""
    files = spark.read.schema(SHARD).parquet(path)
    # One row a part: the range partitions of one write.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                grammar = read_grammar(shard)
                ids = grammar.expand(grammar.symbols).astype("<u4")
                sizes = np.array(shard["doc_lengths"], np.int64)
                ends = np.cumsum(sizes)
                data = [ids[end - size : end].tobytes() for end, size in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), shard["part"]), pa.int32()),
                        pa.array(shard["doc_ids"], pa.int64()),
                        pa.array(shard["before"] + ends - sizes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(map(zlib.crc32, data), pa.int64()),
                        pa.array(data, pa.binary()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    read = files.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    placed = read.join(F.broadcast(parts), "part")
    return placed.select("doc_id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "ids")


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of every stored document, read them back, and return each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, default_tokenizer_path(), max_words=1_000_000)
    return read_token_files(spark, path).drop("ids")
