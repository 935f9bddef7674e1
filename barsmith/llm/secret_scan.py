"""Secrets in documents: credentials, access keys and tokens that must not be trained on.

Each rule is a regular expression. Most rules name some fixed text, so most
documents cannot match them, and an index tells which can: every batch of
documents that a task reads is a segment of a trigram index. A rule's Boolean
query, derived from its expression (``trigram_queries``), intersects the
segment's postings, and only the remaining candidates are searched with the
expression itself. Rules without mandatory trigrams, such as long hexadecimal
runs, search every document. Nothing is shuffled, and results are those of
searching every document for every rule.

Defined results: null and empty texts hold no secret; every row gives a row,
repeated rows and null ids included; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.trigram_queries import TrigramIndex, trigram_query
from barsmith.sources.tables import read_table


class SecretRule(NamedTuple):
    """A kind of secret: matches of ``pattern`` (leftmost, not overlapping)
    whose group ``group`` has ``least`` or more characters. Letters match by
    ASCII rules; ``(?i:...)`` takes either case."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of 32 or more is the whole run, as matches are greedy.
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Public formats of common service tokens and keys.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_login", r"[A-Za-z][A-Za-z0-9+.-]*://[^\s/:@]+:[^\s/:@]+@"),
)
SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Every document's id and ``secrets``: kind, start and end (exclusive) in
    characters, by start, then in the order of the rules."""
    rules = tuple(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        queries = [trigram_query(rule.pattern) for rule in rules]
        index = TrigramIndex(queries)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
            _, offsets, data = texts.buffers()
            places = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            index.load(np.frombuffer(data or b"", np.uint8), places)
            values = texts.to_pylist()
            found: list[list[tuple[int, int, int]]] = [[] for _ in values]
            for number, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for row in index.candidates(query):
                    for match in pattern.finditer(values[row]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[row].append((match.start(), number, match.end()))
            secrets = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(spans)] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, SECRETS)], ["doc_id", "secrets"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def _joined(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each base kind every stored document holds, a digest of those, and the places of all."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]

    def of_kinds(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_joined(of_kinds(*kinds)).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
