"""Benchmark items that occur in documents, also with typing errors or changed words.

An item counts as held if at most ``most_edits`` of its characters are edited.
None is missed:

1. Each item is cut into pieces of six characters that do not overlap (five or
   fewer if the item is short). An edit spoils at most one piece, so a copy of an
   item of p pieces with k edits still has p - k of them. Item and copy drift
   apart by one character an edit at most, so these pieces point to places for
   the item's first character that lie within k characters of each other.
2. Every run of as many characters in the documents is looked up among the
   pieces. Sorting the hits by item and place shows where enough lie together.
3. There, if enough runs of four characters agree as well, the exact edit distance between the item and the best matching stretch
   of the document decides, in characters, in lower case and with white space
   reduced to one space.

Tasks hold the items, so these are taken in portions of ``portion_chars``.

Defined results: items of one or two words and fewer than 20 characters are
found only where they stand unedited and not as part of a longer Latin word;
null and empty texts hold no items, and empty items are held by none; a null id is kept; an item that occurs several
times in a document is reported once, with its smallest distance; repeated
rows are reported repeatedly; other columns are ignored.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.shingles import PLACES
from barsmith.llm.worker_memory import give_back
from barsmith.session import new_work_dir
from barsmith.sources.tables import read_table

FOUND = "doc_id long, item_id long, distance int, similarity double"
PIECE, SPARE = 6, 3  # characters of a piece, and pieces besides one an edit that an item needs for this length
PORTION = 1 << 20  # characters of documents that are looked at together
MOST_HITS = 2 << 20  # looked at together; each takes about 40 bytes
SHIFT = 1 << 31


def plain(text: str) -> str:
    """Lower-case text with single spaces."""
    return " ".join(text.lower().split())


def least_distance(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any stretch of ``text``, column by column in bit vectors."""
    size = len(item)
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << size - 1
    up, down, distance = every, 0, size
    best = distance
    for char in text:
        equal = where.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (every & ~(diagonal | up)), up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & every, left << 1 & every
        up, down = left | (every & ~(diagonal | right)), right & diagonal
        best = min(best, distance)
    return best


def must_be_exact(item: str) -> bool:
    """Whether an item is so short that an edit would make it another one."""
    return len(item) < 20 and len(item.split()) < 3


def stands_alone(item: str, text: str) -> bool:
    """Whether the item occurs in ``text`` other than inside a longer word of Latin letters or digits."""

    def joins(a: str, b: str) -> bool:
        return a.isalnum() and b.isalnum() and max(a, b) < "\u0250"

    at = text.find(item)
    while at >= 0:
        end = at + len(item)
        if not (at and joins(text[at - 1], item[0])) and not (end < len(text) and joins(item[-1], text[end])):
            return True
        at = text.find(item, at + 1)
    return False


def runs(text: str) -> list[str]:
    """All runs of four characters."""
    return [text[i : i + 4] for i in range(len(text) - 3)]


def may_hold(item_runs: list[str], text: str, edits: int) -> bool:
    """Whether ``text`` has as many of the item's runs as so many edits leave; each spoils four."""
    return sum(map(set(runs(text)).__contains__, item_runs)) >= len(item_runs) - 4 * edits


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def slots(codes: np.ndarray, length: int, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for every run of ``length`` characters."""
    count = max(0, len(codes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total += codes[i : i + count] * PLACES[i]
    return (total >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class Pieces:
    """All pieces of one length, ordered by hash: those of slot s stand from ``first[s]`` to ``first[s + 1]``.

    A key plus the place of a hit is the item (upper half) and the place of its first character plus ``SHIFT``.
    """

    length: int
    bits: int
    known: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    edits: np.ndarray
    needed: np.ndarray

    def places(self, codes: np.ndarray, most_hits: float) -> list[tuple[int, int, int]] | None:
        """(item, least and greatest place of its first character) wherever enough of its pieces lie together.

        None if ``codes`` has more than ``most_hits`` hits.
        """
        slot = slots(codes, self.length, self.bits)
        at = np.flatnonzero(self.known[slot])
        low = self.first[slot[at]]
        count = self.first[slot[at] + 1] - low
        ends = np.cumsum(count)
        if not len(at) or ends[-1] > most_hits:
            return None if len(at) else []
        entry = np.repeat(low - ends + count, count) + np.arange(ends[-1])
        hits = np.sort(self.keys[entry] + np.repeat(at, count))
        needed = self.needed[hits >> 32]
        last = np.arange(len(hits)) + needed - 1
        begin = np.flatnonzero(last < len(hits))
        last = last[begin]
        begin, last = hits[begin], hits[last]
        close = last - begin <= self.edits[begin >> 32]
        begin, last = begin[close], last[close]
        apart = np.append(True, begin[1:] > last[:-1] + self.edits[begin[1:] >> 32])[: len(begin)]
        heads = np.flatnonzero(apart)
        tails = np.append(heads[1:], len(begin))[: len(heads)] - 1
        return [(a >> 32, (a & 0xFFFFFFFF) - SHIFT, (b & 0xFFFFFFFF) - SHIFT) for a, b in zip(begin[heads].tolist(), last[tails].tolist())]


def index_items(texts: list[str], most_edits: float) -> list[Pieces]:
    """The pieces of all items, by length."""
    sizes = np.array([len(text) for text in texts], np.int64)
    edits = np.array([0 if must_be_exact(text) else int(most_edits * len(text)) for text in texts], np.int64)
    lengths = np.where(sizes >= PIECE * (edits + SPARE), PIECE, np.minimum(PIECE - 1, sizes // (edits + 1)))
    searched = sizes > 0
    out = []
    for length in np.unique(lengths[searched]).tolist():
        group = np.flatnonzero(searched & (lengths == length))
        bits = max(20, int(sizes[group].sum()).bit_length())
        offsets = [np.arange(0, sizes[i] - length + 1, length) for i in group]
        slot = np.concatenate([slots(code_points(texts[i]), length, bits)[own] for i, own in zip(group, offsets)])
        order = np.argsort(slot, kind="stable")
        first = np.append(0, np.cumsum(np.bincount(slot, minlength=1 << bits)))
        items = np.repeat(group, [len(own) for own in offsets])
        keys = (items << 32) + SHIFT - np.concatenate(offsets)
        out.append(Pieces(length, bits, np.diff(first) > 0, first, keys[order], edits, sizes // length - edits))
    return out


def find_items(documents: DataFrame, items: list[tuple[int, str]], most_edits: float = 0.15) -> DataFrame:
    """doc_id, item_id, distance and similarity for each of a bounded list of items that a document holds."""
    texts = [plain(text) for _, text in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_items(texts, most_edits)
        item_runs = [runs(text) for text in texts]
        overlap = 2 * max(map(len, texts), default=0)

        def look(held: list[tuple[int, str]], best: dict[tuple[int, int], int], pieces: Pieces) -> None:
            """Note the smallest distance of each (row, item) in ``held``, a list of rows and texts."""
            codes = code_points("\0".join(text for _, text in held))
            found = pieces.places(codes, MOST_HITS if len(held) > 1 or len(codes) > 4 * overlap else math.inf)
            if found is None:
                row, text = held[0]
                middle = len(held) // 2 or len(text) // 2
                halves = (held[:middle], held[middle:]) if len(held) > 1 else ([(row, text[: middle + overlap])], [(row, text[middle:])])
                for half in halves:
                    look(half, best, pieces)
                return
            starts = np.cumsum([0] + [len(text) + 1 for _, text in held]).tolist()
            for item, least, most in found:
                size, edits = len(texts[item]), int(pieces.edits[item])
                exact = must_be_exact(texts[item])
                begin, end = max(0, least - edits - exact), most + size + 2 * edits + exact
                for number in range(bisect.bisect_right(starts, begin) - 1, min(bisect.bisect_left(starts, end), len(held))):
                    row, text = held[number]
                    stretch = text[max(0, begin - starts[number]) : end - starts[number]]
                    if exact:
                        if stands_alone(texts[item], stretch):
                            best[row, item] = 0
                    elif may_hold(item_runs[item], stretch, edits):
                        distance = least_distance(texts[item], stretch)
                        if distance <= edits:
                            best[row, item] = min(distance, best.get((row, item), distance))

        for batch in batches:
            best: dict[tuple[int, int], int] = {}
            held, size = [], 0
            for row, text in enumerate(batch.column("text").to_pylist() + [None]):
                text = plain(text or "")
                for start in range(0, len(text), PORTION):
                    held.append((row, text[start : start + PORTION + overlap]))
                    size += len(held[-1][1])
                if held and (size >= PORTION or row == len(batch)):
                    for pieces in index:
                        look(held, best, pieces)
                    held, size = [], 0
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[row], items[item][0], distance, 1 - distance / len(texts[item])) for (row, item), distance in best.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.float64()))],
                ["doc_id", "item_id", "distance", "similarity"],
            )
        del index
        give_back()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, FOUND)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, portion_chars: int = 50_000_000) -> DataFrame:
    """Every item of ``benchmark`` (item_id, text) that each document holds."""
    spark = documents.sparkSession
    items = benchmark.filter("text is not null").select("item_id", "text").distinct()
    portions = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / portion_chars)
    if portions < 2:
        return find_items(documents, [tuple(row) for row in items.collect()])
    # Each portion's finds are written before the next is read, so the driver holds one at a time.
    path = new_work_dir(spark, "benchmark-leaks")
    for portion in range(portions):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion)
        find_items(documents, [tuple(row) for row in own.collect()]).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items held by the stored documents."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
