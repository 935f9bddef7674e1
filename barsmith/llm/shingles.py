"""Hashed word shingles of texts.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z. All words of a text are hashed at
once: a running sum of byte values times powers of an odd number, modulo 2^64,
gives each word's polynomial as a difference of two sums.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240301)
BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False
PLACES = _random.integers(1, 2**64, 16, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def powers(size: int, base: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2^64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One hash per word, in order, and each word's first byte and end."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(16, len(data).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(size, BASE)[: len(data)])])
    return mix((sums[ends] - sums[starts]) * powers(size, pow(BASE, -1, 2**64))[starts]), starts, ends


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, one without words has none."""
    found = hashed_words((text or "").encode())[0]
    if not len(found):
        return found
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        total += found[i : len(found) - width + 1 + i] * PLACES[i]
    return np.unique(mix(total))
