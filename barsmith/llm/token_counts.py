"""Token counts of whole documents, however long.

A very long document is never encoded in one piece. It is cut into chunks that
overlap, each chunk is encoded with character offsets, and neighbouring chunks
are spliced at a boundary inside their overlap where both encodings agree:

* the boundary is a word end followed by a space or line break, which no token
  of either encoding crosses, and
* from there to the last such boundary of the overlap, both encodings hold the
  same ids at the same offsets.

Pre-tokenizers read left to right and end a piece at that point, so the count
equals that of the whole text. Where an overlap has no such boundary (a long
run without white space), it is widened, up to encoding both chunks as one.

Defined results: null and empty texts have 0 bytes and 0 tokens; a null id is
kept; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.word_encoder import default_tokenizer_path, load_encoder
from barsmith.sources.tables import read_table

WORD_END = re.compile(r"(?<=\S)[ \n]")


def _encode(tokenizer, text: str, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a chunk, and each id's start and end in the whole document."""
    found = tokenizer.encode(text, add_special_tokens=False)
    return np.array(found.ids, np.int64), np.array(found.offsets, np.int64).reshape(-1, 2) + first


def _between(chunk: tuple[np.ndarray, np.ndarray], first: int, last: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The chunk's tokens from ``first`` to ``last``, or None if one crosses either place."""
    ids, spans = chunk
    for place in (first, last):
        if ((spans[:, 0] < place) & (spans[:, 1] > place)).any():
            return None
    inside = (spans[:, 0] >= first) & (spans[:, 1] <= last)
    return ids[inside], spans[inside]


def _splice(text: str, left, right, start: int, end: int) -> int | None:
    """A place in the overlap ``[start, end)`` at which both encodings may be joined."""
    ends = [m.start() for m in WORD_END.finditer(text, start + 1, end)]
    if len(ends) < 2:
        return None
    a, b = _between(left, ends[0], ends[-1]), _between(right, ends[0], ends[-1])
    if a is None or b is None or not len(a[0]):
        return None
    return ends[0] if np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1]) else None


def count_long_text(tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> int:
    """Number of tokens of one long text, from overlapping chunks."""
    total, start, end = 0, 0, min(len(text), chunk_chars)
    left = _encode(tokenizer, text[:end], 0)
    while end < len(text):
        width, place = min(overlap_chars, chunk_chars // 2), None
        while place is None and end - width > start:
            first = end - width
            last = min(len(text), first + chunk_chars)
            right = _encode(tokenizer, text[first:last], first)
            place, width = _splice(text, left, right, first, end), 2 * width
        if place is None:  # no boundary up to the left chunk's start: take both as one chunk
            end = min(len(text), end + max(chunk_chars, end - start))
            left = _encode(tokenizer, text[start:end], start)
            continue
        total += int((left[1][:, 0] < place).sum())
        keep = right[1][:, 0] >= place
        left, start, end = (right[0][keep], right[1][keep]), place, last
    return total + len(left[0])


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    chunk_chars: int = 32_768,
    overlap_chars: int = 512,
) -> DataFrame:
    """Bytes and tokens per document, and whether it has more than ``limit`` tokens.

    Reads ``doc_id`` and ``text``; returns doc_id, n_bytes, n_tokens, over_limit.
    Texts longer than ``chunk_chars`` are encoded in overlapping chunks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            values = texts.to_pylist()
            long = [i for i, text in enumerate(values) if len(text) > chunk_chars]
            far = {i: count_long_text(encoder.tokenizer, values[i], chunk_chars, overlap_chars) for i in long}
            for i in long:
                values[i] = ""
            tokens = encoder.lengths_of(values)
            for i, n in far.items():
                tokens[i] = n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every stored document, marking those beyond a 2,048-token context."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_tokenizer_path())
