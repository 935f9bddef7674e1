"""Removed bytes equal those of comparing every 50-byte string of every document."""

import hashlib
import random

import numpy as np
import pytest

from barsmith.llm import repeated_passages
from barsmith.llm.repeated_passages import documents_without_repeats, earlier_strings, remove_repeats
from barsmith.llm.run_index import RunIndex


def brute(rows):
    first, out = {}, []
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc_id)
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - 49 if doc_id is not None else 0):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_index_names_the_first_owner():
    rng = random.Random(2)
    for width in (17, 20, 50) * 8:
        base = bytes(rng.choices(b"abc", k=300))
        strings = [base[a : a + rng.randint(0, 90)] for a in (rng.randrange(250) for _ in range(rng.randint(1, 30)))]
        data = np.frombuffer(b"".join(s + b"\0" for s in strings), np.uint8)
        sizes = np.array([len(s) for s in strings])
        ends = np.cumsum(sizes + 1) - 1
        found = RunIndex(data, np.repeat(np.arange(len(strings)), sizes + 1), width).first_owners(ends - sizes, ends)
        for s, start in zip(strings, ends - sizes):
            for i in range(len(s) - width + 1):
                assert found[start + i] == next(n for n, other in enumerate(strings) if s[i : i + width] in other)


def test_only_strings_that_occur_again_are_indexed(monkeypatch):
    rng = random.Random(3)
    shared = bytes(rng.choices(b"abcdefgh", k=80))
    other = [bytes(rng.choices(b"abcdefgh", k=400)) + b"%d" % n for n in range(6)]
    strings = [other[n] + shared[10 * n :] + other[n + 3][::-1] for n in range(3)]
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    begins = np.append(0, ends[:-1] + 1)
    owners = np.repeat([7, 5, 6], ends - begins + 1)
    indexed = []

    class Index(RunIndex):
        def __init__(self, data, *rest):
            indexed.append(len(data))
            super().__init__(data, *rest)

    monkeypatch.setattr(repeated_passages, "RunIndex", Index)
    found = earlier_strings(np.frombuffer(b"".join(s + b"\xff" for s in strings), np.uint8), begins, ends, owners)
    own = np.flatnonzero(found)
    assert own.tolist() == [*range(411, 432), *range(begins[2] + 401, begins[2] + 412)]
    assert sum(indexed) < 300


@pytest.mark.parametrize("bound", [{}, {"crowd": 3000}, {"crowd": 0}])
def test_removes_what_comparing_all_strings_removes(spark, bound):
    rng = random.Random(4)
    words = ["ab", "Cä", "the", "x", "ing", "ou", "ñ"]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    rows = [(1, None), (2, ""), (3, "a" * 49), (4, "a" * 50), (5, "a" * 5000), (7, passages[0]), (8, passages[0]), (None, passages[1]), (9, "\0" * 120), (6, "\0" * 60)]
    for n in range(100, 220):
        text = ""
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage))
            text += passage[start : start + rng.choice([30, 55, 200])] + "".join(rng.choices("qwzv ", k=rng.randint(0, 30)))
        rows.append((n, text))
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)
    got = remove_repeats(df, **bound).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == brute(rows)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_zero_characters_are_text(spark):
    rows = [(n, chr(97 + n) * 30 + "\0" * 49) for n in range(5)] + [(9, "\0" * 50), (10, "z" * 20 + "\0" * 50)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == brute(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in documents_without_repeats(spark, tables).collect()), key=repr) == brute(rows)
