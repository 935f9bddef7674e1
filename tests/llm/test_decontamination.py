"""Copied items are found, edited or not, and clean documents are left alone."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm.decontamination import benchmark_leaks, document_leaks, least_distance, plain


def slow_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abcd", max_size=20))
def test_distance_equals_dynamic_programming(item, text):
    assert least_distance(item, text) == slow_distance(item, text)


def made_up(rng, n):
    syllables = ["ka", "to", "ri", "men", "sol", "ü", "pe", "ga", "lun", "wi"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_finds_copies_with_edits(spark):
    rng = random.Random(1)
    items = [(i, made_up(rng, rng.randint(15, 60))) for i in range(40)] + [(90, made_up(rng, 8)), (91, "ka to ri"), (92, "a"), (93, None), (94, "")]
    docs, want = [], set()
    for n in range(400):
        text = made_up(rng, rng.choice([0, 5, 300]))
        if n % 2:
            item, copy = items[n // 2 % 41]
            copy = list(copy.upper() if n % 3 else copy.replace(" ", " \n"))
            for _ in range(len(copy) // 20 if item != 90 else 1):  # corrupted on purpose
                spot = rng.randrange(len(copy))
                copy[spot] = rng.choice(["", "z", copy[spot] + "q"])
            text = f"{text} {''.join(copy)} {made_up(rng, 20)}"
            want.add((n, item))
        docs.append((n, text, "x"))
    docs += [(900, None, "x"), (901, "", "x"), (None, items[0][1], "x"), (902, "ka " * 30_000, "x"), (903, items[1][1], "x"), (903, items[1][1], "x")]
    want |= {(None, 0), (903, 1)}
    found = benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    got = {(r.doc_id, r.item_id) for r in found if r.item_id not in (91, 92)}
    assert got == want, want ^ got
    assert sum(r.doc_id == 903 for r in found) == 2 and {r.distance for r in found if r.doc_id in (None, 903)} == {0}
    texts = {d: t for d, t, _ in docs}
    assert {r.doc_id for r in found if r.item_id == 92} == {d for d, t in texts.items() if "a" in plain(t or "").split()}
    assert all("ka to ri" in plain(texts[r.doc_id]) or r.distance == 1 for r in found if r.item_id == 91)


@pytest.mark.parametrize("percent", [10, 15])
def test_misses_no_copy_within_the_allowed_edits(spark, percent):
    rng = random.Random(percent)
    items = [(i, made_up(rng, rng.choice([3, 5, 9, 20, 60]))) for i in range(200)]
    docs = []
    for i, item in items:
        copy = list(item)
        for spot in rng.sample(range(len(copy)), len(copy) * percent // 100):  # corrupted on purpose
            copy[spot] = rng.choice(["", "z", copy[spot] + "q"])
        docs.append((i, f"{made_up(rng, 50)} ({''.join(copy)}) {made_up(rng, 50)}"))
    docs.append((900, " ".join(map(str, range(200_000)))[: (1 << 20) - 20] + docs[7][1]))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert {(i, i) for i, _ in items} | {(900, 7)} <= got
    texts = dict(docs)
    assert all(r.distance == least_distance(plain(dict(items)[r.item_id]), plain(texts[r.doc_id])) for r in found if r.doc_id < 900)


def test_short_items_and_items_without_spaces(spark):
    question = "请问法国的首都是哪一座城市呢谢谢你告诉我答案吧"
    items = [(1, question), (2, "cat"), (3, "New York"), (4, "你好吗"), (5, "é")]
    docs = [
        (1, f"前言{question}后记"), (2, f"{question[:9]}x{question[10:]}"), (3, "A category of cats, wildcat"), (4, "category (Cat)"), (5, "in new  york."),
        (6, "他说你好吗然后"), (7, "New Yorker"), (8, "caté é"), (9, question[:12]),
    ]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(1, 1, 0), (2, 1, 1), (4, 2, 0), (5, 3, 0), (6, 4, 0), (8, 5, 0)]


def test_items_are_taken_in_portions(spark):
    items = [(i, made_up(random.Random(i), 12)) for i in range(30)]
    docs = spark.createDataFrame([(i, f"So: {text}.") for i, text in items], "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), portion_chars=400).collect()
    assert {(i, i) for i, _ in items} <= {(r.doc_id, r.item_id) for r in found}


def test_very_many_hits_are_looked_at_in_parts(spark):
    docs = spark.createDataFrame([(1, "ab " * 30_000 + "ab ab cd"), (2, "ab cd")], "doc_id long, text string")
    items = spark.createDataFrame([(i, "ab " * (40 + i) + "cd") for i in range(20)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.distance) for r in benchmark_leaks(docs, items).collect()} == {(1, i, 0) for i in range(20)}


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    assert benchmark_leaks(docs, none).count() == 0 and benchmark_leaks(docs.limit(0), one).count() == 0
    assert benchmark_leaks(docs, one).count() == 1


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_stored_copies(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{tables}/benchmark.parquet").collect()
    exact = {(d.doc_id, i.item_id) for d in docs for i in items if plain(i.text) in plain(d.text)}
    assert exact and exact <= {(r.doc_id, r.item_id) for r in document_leaks(spark, tables).collect()}
