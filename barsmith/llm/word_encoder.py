"""Token ids of many texts with a tokenizer that treats white space as a word end.

Such a tokenizer never joins characters across a space or line break, so a
text's ids are the ids of its words in order. Prose repeats its words, so each
worker encodes a word once and looks it up afterwards. Tokenizers that keep
white space inside tokens are recognised when they are loaded, and their texts
are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable
from itertools import chain
from operator import attrgetter

import numpy as np

WORD_BPE = "word_bpe_49k.json"
token_id = attrgetter("id")
PUNCTUATION = "!#$%&()*+,-./:;=?@"
LATIN_WORD = re.compile(f"([a-zß-öø-ÿ]+)([{re.escape(PUNCTUATION)}]*)")


def default_tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


@functools.lru_cache(maxsize=2)
def load_encoder(path: str, max_words: int = 400_000) -> "WordEncoder":
    """One encoder per worker process, tokenizer file and number of words to remember."""
    return WordEncoder(path, max_words, 10 * max_words)


class _WordIndex(dict):
    """Word to its row in the encoder's tables; unseen words get the next row."""

    def __init__(self) -> None:
        super().__init__()
        self.unseen: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.unseen.append(word)
        return row


class _ByteSymbols(dict):
    """Character code to the symbols that byte-level vocabularies write its UTF-8 bytes with."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        (symbols, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = symbols
        return symbols


class _Marks(dict):
    """Punctuation that follows a word to its ids; the first 10,000 short runs are remembered."""

    def __init__(self, ids_of: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.ids_of = ids_of

    def __missing__(self, mark: str) -> list[int]:
        ids = self.ids_of(mark)
        if len(self) < 10_000 and len(mark) < 20:
            self[mark] = ids
        return ids


class WordEncoder:
    """Encodes batches of texts; ``max_words`` and ``max_ids`` bound what it remembers."""

    def __init__(self, path: str, max_words: int = 400_000, max_ids: int = 4_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_words, self.max_ids = max_words, max_ids
        self.by_word = self._ids("A b\n c's") == self._ids("A") + self._ids("b") + self._ids("c's")
        self.symbols = _ByteSymbols()
        self.marks = _Marks(self._ids)
        tried = [(word, mark) for word in ("a", "them", "été") for mark in (*PUNCTUATION, "...", "-.", "")]
        self.plain = self.by_word and all(self._ids(word.upper() + mark) == self._letters(word) + self.marks[mark] for word, mark in tried)
        self.index = _WordIndex()
        self.lengths, self.starts, self.uses = (np.zeros(1024, np.int64) for _ in range(3))
        self.ids = np.zeros(1 << 16, np.uint32)
        self.words = self.used = self.kept = 0

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """Ids of a word of lower-case Latin letters, which need no clean-up or splitting first."""
        return list(map(token_id, self.tokenizer.model.tokenize(word.translate(self.symbols))))

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; ``plain`` tokenizers take Latin letters without the costly clean-up,
        and only once for all ways to write a word in capitals or with punctuation."""
        found: list[list[int] | None] = [None] * len(words)
        if self.plain:
            fresh: dict[str, list[int]] = {}
            for i, word in enumerate(words):
                if match := LATIN_WORD.fullmatch(word.lower()):
                    letters, mark = match.groups()
                    ids = fresh.get(letters)
                    if ids is None:
                        row = self.index.get(letters, self.words)
                        if row < self.words:
                            start = self.starts[row]
                            ids = self.ids[start : start + self.lengths[row]].tolist()
                        else:
                            ids = self._letters(letters)
                        fresh[letters] = ids
                    found[i] = ids + self.marks[mark] if mark else ids
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, encoding in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            found[i] = encoding.ids
        return found

    def _forget(self) -> None:
        """Keep only words that were used more than once since the last time, half of the table at most."""
        often = np.flatnonzero(self.uses[: self.words] > 1)
        if len(often) > self.max_words // 2:
            most = np.argpartition(-self.uses[often], self.max_words // 2)[: self.max_words // 2]
            often = np.sort(often[most])
        sizes = self.lengths[often]
        ends = np.cumsum(sizes)
        if len(often) and ends[-1] > self.max_ids // 2:
            often = often[ends <= self.max_ids // 2]
            sizes, ends = sizes[: len(often)], ends[: len(often)]
        known, index = list(self.index), _WordIndex()
        for row, old in enumerate(often.tolist()):
            index[known[old]] = row
        used = int(sizes.sum())
        ids = self.ids[np.repeat(self.starts[often] - (ends - sizes), sizes) + np.arange(used)]
        self.ids[:used], self.starts[: len(often)], self.lengths[: len(often)] = ids, ends - sizes, sizes
        uses = self.uses[often] // 2
        self.uses[:] = 0
        self.uses[: len(often)] = uses
        self.index, self.words, self.used, self.kept = index, len(often), used, len(often)

    def tidy(self) -> None:
        """Between stretches of work: forget words that were used once, if words learned since the last time fill a quarter of the table or more."""
        if self.words - self.kept > self.max_words // 4:
            self._forget()

    def _learn(self, words: list[str]) -> None:
        for first in range(0, len(words), 16384):
            found = self._encode(words[first : first + 16384])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            end, last = self.used + int(sizes.sum()), self.words + len(found)
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(end - len(self.ids), len(self.ids)), np.uint32)])
            if last > len(self.lengths):
                more = np.zeros(max(last - len(self.lengths), len(self.lengths)), np.int64)
                self.lengths, self.starts, self.uses = (np.concatenate([held, more]) for held in (self.lengths, self.starts, self.uses))
            self.ids[self.used : end] = np.fromiter(chain.from_iterable(found), np.uint32, end - self.used)
            self.lengths[self.words : last] = sizes
            self.starts[self.words : last] = self.used + np.cumsum(sizes) - sizes
            self.used, self.words = end, last

    def _rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The table row of every word of the texts, and how many words each text has."""
        if len(self.index) > self.max_words or self.used > self.max_ids:
            self._forget()
        parts = [np.fromiter(map(self.index.__getitem__, text.replace("\n", " ").split(" ")), np.int32) for text in texts]
        unseen, self.index.unseen = self.index.unseen, []
        self._learn(unseen)
        rows = np.concatenate(parts)
        np.add.at(self.uses, rows, 1)
        return rows, np.fromiter(map(len, parts), np.int64, len(parts))

    def lengths_of(self, texts: list[str]) -> np.ndarray:
        """How many ids each text has."""
        if not texts:
            return np.zeros(0, np.int64)
        if not self.by_word:
            return np.array([len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int64)
        rows, words = self._rows(texts)
        return np.add.reduceat(self.lengths[rows], np.cumsum(words) - words)

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many of them each text has."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        rows, words = self._rows(texts)
        sizes = self.lengths[rows]
        before = np.cumsum(sizes) - sizes
        places = np.repeat(self.starts[rows] - before, sizes) + np.arange(int(sizes.sum()))
        return self.ids[places], np.add.reduceat(sizes, np.cumsum(words) - words)
