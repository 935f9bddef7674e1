"""Token counts equal those of encoding each text whole."""

import pytest
from tokenizers import Tokenizer

from barsmith.llm.token_counts import count_long_text, count_tokens
from barsmith.llm.word_encoder import default_tokenizer_path

# Made-up texts: odd white space, a special token's string, letters outside ASCII, no spaces at all.
TEXTS = [
    None, "", " ", "\n\n", "One two.  Three's\tfour\x1cfive\x0bsix", "it's <|endoftext|>we'll 123 45", "a<|startoftext|>b",
    "Straße ÉTÉ é ́x Σίσυφος", "x" * 3000, "word " * 900 + "end", "1234567890" * 200, " a b 　c", "漢字かな " * 300,
    "One two.  Three's\tfour\x1cfive\x0bsix",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def whole(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("chunk_chars", [60, 32_768])
def test_counts_equal_whole_encoding(spark, tokenizer, chunk_chars):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in count_tokens(df, default_tokenizer_path(), limit=100, chunk_chars=chunk_chars, overlap_chars=16).collect()}
    for i, text, _ in rows:
        assert got[i].n_tokens == whole(tokenizer, text), repr(text)
        assert got[i].n_bytes == len((text or "").encode())
        assert got[i].over_limit == (got[i].n_tokens > 100)


@pytest.mark.parametrize("text", ["ab cd, ef. " * 400, "ab " * 50 + "q" * 700 + " cd" * 80, "z" * 900])
@pytest.mark.parametrize("overlap", [1, 7, 40])
def test_long_text_is_spliced_exactly(tokenizer, text, overlap):
    assert count_long_text(tokenizer, text, 101, overlap) == whole(tokenizer, text)


def test_tokenizer_that_keeps_spaces(tokenizer):
    path = default_tokenizer_path().replace("word_bpe_49k", "byte_bpe_50k")
    keeps = Tokenizer.from_file(path)
    text = "The  cat's\n\n sat on 12 mats. " * 60
    assert count_long_text(keeps, text, 128, 20) == whole(keeps, text)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(df, default_tokenizer_path()).count() == 0
