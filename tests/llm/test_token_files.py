"""Files read back to the ids of every document, in order; grammars decode from any place."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm.repair_grammar import compress
from barsmith.llm.token_files import corpus_token_files, read_token_files, write_token_files
from barsmith.llm.word_encoder import WordEncoder, default_tokenizer_path


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=40), min_size=1, max_size=12), st.integers(0, 10**6))
def test_grammar_round_trip(documents, seed):
    ids = np.array([i for d in documents for i in d], np.uint32)
    last = np.zeros(len(ids), bool)
    last[np.cumsum([len(d) for d in documents]) - 1] = True
    grammar = compress(ids, last, min_count=2)
    assert np.array_equal(grammar.expand(grammar.symbols), ids)
    start, stop = sorted((seed % len(ids), seed // 7 % len(ids)))
    assert np.array_equal(grammar.ids(start, stop + 1), ids[start : stop + 1])
    ends = set(np.cumsum(grammar.symbol_lengths(grammar.symbols)))
    assert set(np.flatnonzero(last) + 1) <= ends


def test_repeats_shrink():
    ids = np.tile(np.arange(50, dtype=np.uint32), 400)
    last = np.zeros(len(ids), bool)
    last[-1] = True
    assert len(compress(ids, last).symbols) < len(ids) / 20


def want(rows):
    tokenizer, start, out = Tokenizer.from_file(default_tokenizer_path()), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("shard_ids", [1, 1 << 20])
def test_odd_rows(spark, tmp_path, shard_ids):
    rows = [(5, None), (2, ""), (None, "no id"), (7, "Long text. " * 9000), (3, "same"), (3, "same"), (-4, "été <|endoftext|>"), (1, "\n")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(3)
    path = str(tmp_path / "ids")
    write_token_files(df, path, default_tokenizer_path(), shard_ids=shard_ids)
    assert [tuple(r) for r in read_token_files(spark, path).drop("ids").orderBy("start").collect()] == want(rows)


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, default_tokenizer_path())
    assert read_token_files(spark, path).count() == 0


def test_stored_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert [tuple(r) for r in corpus_token_files(spark, tables).orderBy("start").collect()] == want(rows)


def test_words_used_once_are_not_kept_between_shards():
    encoder = WordEncoder(default_tokenizer_path(), max_words=400)
    often, once = "the same few words", " ".join(f"word{i}" for i in range(300))
    before = encoder.ids_of([often, often, once])
    encoder.tidy()
    assert encoder.words == len(often.split())
    after = encoder.ids_of([often, often, once])
    assert all(np.array_equal(a, b) for a, b in zip(before, after))


def test_a_word_is_encoded_once_for_all_ways_to_write_it(monkeypatch):
    encoder, encoded = WordEncoder(default_tokenizer_path()), []
    letters = encoder._letters
    monkeypatch.setattr(encoder, "_letters", lambda word: encoded.append(word) or letters(word))
    texts = ["nightingale Nightingale, NIGHTINGALE... nightingale***", "(nightingale) Nightingale!? nightingale's nightingale-"]
    for text in texts:
        assert encoder.ids_of([text])[0].tolist() == Tokenizer.from_file(default_tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert encoded == ["nightingale"]


def test_words_in_use_are_not_sorted_out_again_before_new_ones_come():
    encoder = WordEncoder(default_tokenizer_path(), max_words=400)
    often = " ".join(f"word{i}" for i in range(150))
    encoder.ids_of([often] * 9)
    encoder.tidy()
    index = encoder.index
    encoder.ids_of([f"{often} another"])
    encoder.tidy()
    assert encoder.index is index
