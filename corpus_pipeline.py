"""From raw documents to the token files of a training run.

Each stage works on all documents that the one before it kept. Stages are
written as Parquet and read again, so a lost executor repeats only work of the
current one.

1. ``drop_toxic_documents`` rejects documents with a toxic sentence.
2. ``drop_near_duplicates`` keeps one document of every group of near copies.
3. ``drop_benchmark_leaks`` rejects documents that hold a benchmark item.
4. ``order_by_mix`` puts the documents in an order in which every stretch has
   the sources in their target weights.
5. ``write_tokens`` encodes them in that order and returns each document's
   place in the token files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.decontamination import benchmark_leaks
from barsmith.llm.near_duplicates import near_duplicate_groups
from barsmith.llm.source_mixing import CORPUS_WEIGHTS, mix_sources
from barsmith.llm.token_files import read_token_files, write_token_files
from barsmith.llm.toxicity import drop_toxic, train
from barsmith.llm.word_encoder import default_tokenizer_path
from barsmith.session import new_work_dir
from barsmith.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the stored labels does not find toxic."""
    return drop_toxic(docs, train(docs, read_table(spark, sf_dir, "labels")))


def _packed(docs: DataFrame, *keys: Column) -> DataFrame:
    """The documents as one column ``row``, which no other column can clash with, beside ``keys``."""
    return docs.select(F.struct("*").alias("row"), *keys)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of similarity 0.80 or more; equal rows stay once.

    The smallest id stays. Should different texts share an id, or have none,
    they are told apart by keys of their own, which count as smaller.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull())
    texts = docs.groupBy("doc_id").agg(F.min(text).alias("least"), F.max(text).alias("most"))
    shared = texts.where("least < most or doc_id is null").select(F.col("doc_id").alias("shared_id")).checkpoint()
    key = F.col("doc_id")
    if not shared.isEmpty():
        own = F.bitwise_not(F.shiftrightunsigned(F.xxhash64("doc_id", text), 1))
        docs = _packed(docs, key, F.col("text")).join(shared, key.eqNullSafe(F.col("shared_id")), "left")
        key = F.when(F.col("shared_id").isNotNull() | F.col("doc_id").isNull(), own).otherwise(F.col("doc_id"))
        keyed = docs.select("row", key.alias("doc_id"), "text")
    else:
        keyed = _packed(docs, key, F.col("text"))
    copies = near_duplicate_groups(keyed, similarity=80, rows=6).filter("not kept").select("doc_id")
    kept = keyed.join(copies, "doc_id", "left_anti").select("row", "doc_id", text.alias("text"))
    return kept.dropDuplicates(["doc_id", "text"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with a few edits."""
    keyed = _packed(docs, F.xxhash64("text").alias("key"), F.col("text"))  # ids can be null
    leaks = benchmark_leaks(keyed.select(F.col("key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def order_by_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order of the mix: file by file and row by row once written."""
    mixed = mix_sources(_packed(docs, F.col("doc_id"), F.col("source"), F.length("text").alias("size")), CORPUS_WEIGHTS, size="size")
    return mixed.repartitionByRange("slot", "offset").sortWithinPartitions("slot", "offset", "doc_id").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the token files, which follow the order of the rows in ``docs``' files."""
    path = new_work_dir(spark, "corpus-tokens")
    stored = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    write_token_files(stored, path, default_tokenizer_path(), order=("file", "row"))
    return read_token_files(spark, path).drop("ids")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", order_by_mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
