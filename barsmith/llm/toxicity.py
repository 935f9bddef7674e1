"""Toxicity of documents and of their sentences, learned from document labels.

Labels say only whether a document is toxic, not where. The model scores each
sentence, p = sigmoid(bias + sum of its words' weights), and a document is
toxic if at least one sentence is (noisy-or): P = 1 - product(1 - p). Training
fits P to the labels, so the weight settles on the sentences that explain
them, and the same scores then point out the offending sentences.

A word's weight is the sum of weights of hashed features: the word in lower
case without outer punctuation, and its first four, five and six letters, which
carry over to inflected forms.

Only the labelled sample is fitted on one machine: at most ``per_class``
documents of either label, chosen by a hash of their id. Every document is
scored in parallel, over its whole text.

Defined results: null and empty texts have no sentence and get the score of an
empty sentence; labels other than 0 and 1 are not learned from; without
labels of both kinds every sentence scores the share of toxic labels (0
without labels); repeated rows are scored repeatedly; other columns are ignored.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.worker_memory import give_back, small_batches
from barsmith.sources.tables import read_table

PUNCTUATION = ".,;:!?\"'()[]{}<>*_-–—…«»„“”¡¿"
PREFIXES = (4, 5, 6)
BUCKETS = 1 << 18


def _features(word: str) -> list[int]:
    """Hashed features of a word; bucket 0 stands for none."""
    core = word.lower().strip(PUNCTUATION)
    if not core:
        return [0] * (1 + len(PREFIXES))
    names = [core, *(f"{n}^{core[:n]}" if len(core) >= n else "" for n in PREFIXES)]
    return [1 + zlib.crc32(name.encode()) % (BUCKETS - 1) if name else 0 for name in names]


class _Words(dict):
    """Word to row; keeps each new word's features and whether it ends a sentence."""

    def __init__(self) -> None:
        super().__init__()
        self.features = array("i")  # one after another: lists of them take ten times the memory
        self.ends: list[bool] = []

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.features.extend(_features(word))
        self.ends.append(word.rstrip("\"')»”").endswith((".", "!", "?", "…")))
        return row

    def rows(self, text: str) -> np.ndarray:
        """Rows of the text's words; a line break counts as a word that ends a sentence."""
        return np.fromiter(map(self.__getitem__, text.replace("\n", " . ").split()), np.int32)


def _sentences(ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence, and first sentence of each text, of concatenated texts that have words."""
    starts = np.zeros(len(ends) + 1, bool)
    texts = np.cumsum(sizes) - sizes
    starts[texts] = True
    starts[1:] |= ends
    first = np.flatnonzero(starts[:-1])
    return first, np.searchsorted(first, texts)


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature bucket, and the bias of every sentence."""

    weights: np.ndarray
    bias: float

    def values(self, features: Sequence[int]) -> np.ndarray:
        return self.weights[np.array(features, np.int64).reshape(-1, 1 + len(PREFIXES))].sum(axis=1)


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float, steps: int = 250, rate: float = 0.3, thrift: float = 1.0, start: float = -8.0, calm: float = 3e-3) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    ``toxic_share`` is the share of toxic documents among all labels; the
    sample's two classes are weighted to it, so scores are probabilities.
    A feature gets a weight only if that explains more than about ``thrift``
    documents (an L1 penalty), so rare words cannot stand for single documents.
    Every sentence starts with the log-odds ``start``, low enough for a clean
    text of many sentences to stay clean; ``calm`` damps the first steps.
    """
    if toxic.all() or not toxic.any():
        share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    words = _Words()
    parts = [words.rows(text if text.strip() else ".") for text in texts]
    rows, sizes = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
    features = np.array(words.features, np.int64).reshape(-1, 1 + len(PREFIXES))
    first, owner = _sentences(np.array(words.ends)[rows], sizes)
    del words, parts
    length = np.diff(np.append(first, len(rows)))
    sentences = np.diff(np.append(owner, len(first)))
    importance = np.where(toxic, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean())) / len(texts)
    # Whatever has a value for every word is made for some sentences at a time.
    blocks = [(slice(at, at + 4096), np.s_[first[at] : first[at + 4096] if at + 4096 < len(first) else len(rows)]) for at in range(0, len(first), 4096)]
    weights, bias = np.zeros(BUCKETS), start
    seen, bias_seen = np.full(BUCKETS, calm**2), calm**2
    price = thrift * min(importance[toxic].max(), importance[~toxic].max())
    for _ in range(steps):
        value = weights[features].sum(axis=1)
        z = np.concatenate([np.add.reduceat(value[rows[span]], first[block] - span.start) for block, span in blocks]) + bias
        mass = np.add.reduceat(_softplus(z), owner)
        slope = importance * np.where(toxic, -1 / np.expm1(np.clip(mass, 1e-9, 500)), 1.0)
        by_sentence = np.repeat(slope, sentences) * np.exp(-_softplus(-z))
        by_word = np.zeros(len(features))
        for block, span in blocks:
            np.add.at(by_word, rows[span], np.repeat(by_sentence[block], length[block]))
        gradient = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), BUCKETS)
        gradient[0] = 0
        seen += gradient**2
        step = rate / np.sqrt(seen)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * price, 0)
        bias_seen += by_sentence.sum() ** 2
        bias -= rate * by_sentence.sum() / np.sqrt(bias_seen)
    return ToxicityModel(weights, float(bias))


def train(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic), fitted on at most ``per_class`` documents of each label."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not counts:
        return ToxicityModel(np.zeros(BUCKETS), -50.0)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.filter("toxic = 0").orderBy(*order).limit(per_class).unionByName(known.filter("toxic = 1").orderBy(*order).limit(per_class))
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "text"], kind="stable")
    share = counts.get(1, 0) / sum(counts.values())
    return fit(list(rows["text"]), rows["toxic"].to_numpy(bool), share)


class _Scorer:
    """Scores texts with a model; ``max_words`` bounds how many distinct words it remembers."""

    def __init__(self, model: ToxicityModel, max_words: int = 300_000) -> None:
        self.model, self.max_words = model, max_words
        self._forget()

    def _forget(self) -> None:
        self.words, self.value, self.ends = _Words(), np.zeros(0), np.zeros(0, bool)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text, and the position of its worst sentence (-1 without text)."""
        if len(self.words) > self.max_words:
            self._forget()
        parts = [self.words.rows(text) for text in pc.fill_null(texts, "").to_pylist()]
        if len(self.words) > len(self.value):
            room = np.zeros(len(self.words))
            self.value, self.ends = np.concatenate([self.value, room]), np.concatenate([self.ends, room > 0])
        new = slice(len(self.words) - len(self.words.ends), len(self.words))
        self.value[new], self.ends[new] = self.model.values(self.words.features), self.words.ends
        self.words.features, self.words.ends = array("i"), []
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        mass, worst = np.full(len(parts), _softplus(np.array(self.model.bias))), np.full(len(parts), -1)
        full = np.flatnonzero(sizes)
        if len(full):
            rows = np.concatenate(parts)
            first, owner = _sentences(self.ends[rows], sizes[full])
            z = np.add.reduceat(self.value[rows], first) + self.model.bias
            mass[full] = np.add.reduceat(_softplus(z), owner)
            of = np.repeat(np.arange(len(full)), np.diff(np.append(owner, len(first))))
            worst[full] = np.lexsort((-z, of))[owner] - owner
        return -np.expm1(-mass), worst


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and worst_sentence (its position from 0, null without text) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in small_batches(batches):
            scores, worst = scorer(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(worst, pa.int64(), mask=worst < 0)],
                ["doc_id", "score", "worst_sentence"],
            )
        del scorer
        give_back()

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(score, "doc_id long, score double, worst_sentence long")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in small_batches(batches):
            yield batch.filter(pa.array(scorer(batch.column("text"))[0] < threshold))
        del scorer
        give_back()

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every stored document, learned from the labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_documents(documents, train(documents, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "worst_sentence",
    )
