"""Which texts can match a regular expression, told from an index of trigrams.

``trigram_query`` derives from an expression what every match must contain: a
list of conditions that all have to hold, each a list of alternatives, each a
set of trigrams (three bytes of UTF-8, A-Z lower-cased). ``(api_?key)=`` gives
one condition with the alternatives ``apikey=`` and ``api_key=``. An expression
without mandatory trigrams gives no condition, so every text is a candidate.

``TrigramIndex`` holds the postings of one segment of texts: for each trigram
that some query asks for, the rows that contain it.
"""

from __future__ import annotations

from re import _parser as regex_parser
from re import ASCII

import numpy as np

Trigrams = frozenset[bytes]

# A set of possible strings larger than this is closed as a condition of its own.
MOST_STRINGS = 64
ZERO_WIDTH = {"AT", "ASSERT", "ASSERT_NOT"}
REPEATS = {"MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"}
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def _lower(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").lower()


def _item(op: str, value) -> tuple[set[str] | None, list[set[str]]]:
    """The strings that one part of an expression can match (None: too many to
    list) and further conditions, each a set of strings of which one occurs."""
    if op == "LITERAL":
        return {chr(value)}, []
    if op in ZERO_WIDTH:
        return {""}, []
    if op == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(code) for _, code in value}, []
    if op == "SUBPATTERN":
        return _sequence(value[3])
    if op == "ATOMIC_GROUP":
        return _sequence(value)
    if op == "BRANCH":
        parts = [_sequence(part) for part in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), []
        # One condition of every branch, the one with the longest strings: any match meets one of them.
        best = [max(conditions if strings is None else [strings], key=lambda c: min(map(len, c)), default={""}) for strings, conditions in parts]
        return None, [set().union(*best)]
    if op in REPEATS:
        least, most, part = value
        strings, conditions = _sequence(part)
        if strings is not None and least == 0 and most == 1:
            return strings | {""}, []
        if strings is not None and len(strings) == 1 and least == most:
            return {next(iter(strings)) * least}, []
        if least == 0:
            return None, []
        return None, conditions if strings is None else [strings]
    return None, []


def _sequence(items) -> tuple[set[str] | None, list[set[str]]]:
    strings, conditions, listed = {""}, [], True
    for op, value in items:
        found, more = _item(str(op), value)
        conditions += more
        if found is not None and len(strings) * len(found) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in found}
            continue
        conditions.append(strings)
        listed, strings = False, {""} if found is None else found
    return (strings, conditions) if listed else (None, [*conditions, strings])


def trigram_query(pattern: str) -> list[list[Trigrams]]:
    """Conditions that every text with a match of ``pattern`` meets; none if it has no mandatory trigrams."""
    strings, conditions = _sequence(regex_parser.parse(pattern, ASCII))
    query = []
    for wanted in conditions if strings is None else [strings]:
        texts = [_lower(text) for text in wanted]
        if min(map(len, texts)) < 3:
            continue
        sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
        query.append([s for s in sets if not any(other < s for other in sets)])
    return query


class TrigramIndex:
    """Postings of the trigrams that a fixed set of queries asks for, over one segment of texts at a time."""

    def __init__(self, queries: list[list[list[Trigrams]]]) -> None:
        asked = sorted({t for query in queries for condition in query for s in condition for t in s})
        self.number = {trigram: i for i, trigram in enumerate(asked)}
        self.codes = np.array([int.from_bytes(t, "big") for t in asked], np.uint32)
        self.is_asked = np.zeros(1 << 24, bool)
        self.is_asked[self.codes] = True
        self.postings = np.zeros((len(asked), 0), bool)

    def load(self, data: np.ndarray, offsets: np.ndarray, piece: int = 1 << 22) -> None:
        """Index the texts that lie one after another in ``data``, text i between offsets i and i + 1."""
        self.postings = np.zeros((len(self.codes), len(offsets) - 1), bool)
        for first in range(int(offsets[0]), int(offsets[-1]), piece):
            part = LOWER[data[first : min(first + piece + 2, int(offsets[-1]))]].astype(np.uint32)
            codes = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
            found = np.flatnonzero(self.is_asked[codes])
            rows = np.searchsorted(offsets, found + first, "right") - 1
            inside = found + first + 2 < offsets[rows + 1]
            self.postings[np.searchsorted(self.codes, codes[found[inside]]), rows[inside]] = True

    def candidates(self, query: list[list[Trigrams]]) -> np.ndarray:
        """Rows that meet every condition of the query."""
        rows = np.ones(self.postings.shape[1], bool)
        for condition in query:
            met = [self.postings[[self.number[t] for t in trigrams]].all(axis=0) for trigrams in condition]
            rows &= np.logical_or.reduce(met)
        return np.flatnonzero(rows)
