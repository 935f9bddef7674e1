"""The model finds unseen toxic documents and points to the offending sentence."""

import random
import tracemalloc

import numpy as np
import pytest

from barsmith.llm.toxicity import fit, score_documents, toxicity_scores, train

# Made-up words; "vorpalous" and its inflections stand for insults.
PLAIN = ["river", "stone", "window", "quiet", "seven", "garden", "paper", "light", "under", "bridge", "morning", "table"]


def made_up(seed, toxic):
    rng = random.Random(seed)
    sentences = [" ".join(rng.choices(PLAIN, k=8)) for _ in range(rng.randint(3, 12))]
    spot = rng.randrange(len(sentences))
    if toxic:
        sentences[spot] += " vorpal" + rng.choice(["ous", "ic", "ed", "ing"]) + " stone"
    return ". ".join(sentences) + ".", spot


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, made_up(i, i % 5 == 0)[0], int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return train(docs.drop("toxic"), docs.select("doc_id", "toxic"))


def test_finds_unseen_documents_and_sentences(spark, model):
    cases = [(i, *made_up(i, i % 2 == 0)) for i in range(5000, 5200)]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(cases, "doc_id long, text string, score int"), model).collect()}
    for i, _, spot in cases:
        assert (got[i].score >= 0.3) == (i % 2 == 0)
        if i % 2 == 0:
            assert got[i].worst_sentence == spot


def test_odd_rows(spark, model):
    long = "river stone. " * 20_000
    rows = [(1, None), (2, ""), (3, " \n "), (4, "..."), (None, "river"), (5, long), (5, long), (6, long + "vorpalous stone.")]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].score == by_id[2].score and by_id[1].worst_sentence is None
    assert by_id[6].score > 0.3 and by_id[6].worst_sentence == 20_000


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels, want in ([], 0), ([(1, 0), (2, None), (None, 1)], 0), ([(1, 1)], 1):
        found = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(abs(r.score - want) < 1e-3 for r in score_documents(docs, found).collect())
    assert score_documents(docs.limit(0), found).count() == 0


def test_held_out_labels_of_stored_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = toxicity_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    right = (scored.predicted == scored.toxic)
    assert right.mean() > 0.96 and right[scored.toxic == 0].mean() > 0.98


def test_fitting_holds_few_bytes_for_each_word():
    texts = [" ".join(f"word{(n * k) % 997}." if k % 12 == 0 else f"word{(n * k) % 997}" for k in range(1000)) for n in range(2000)]
    tracemalloc.start()
    fit(texts, np.arange(len(texts)) % 2 == 0, 0.5, steps=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * 2_000_000
