"""Re-Pair: a sequence of ids as a grammar of repeated pairs.

The most frequent pairs of neighbouring symbols are replaced by new symbols,
again and again, until no pair repeats often enough. Each rule names its two
symbols; its expansion length is kept, so any stretch of the original ids can
be decoded without what lies before it. Pairs never reach across the end of a
document.

Every round replaces many pairs at once. Where two chosen pairs overlap, the
more frequent one wins; in a run of equal symbols every second pair is taken.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Grammar:
    """``symbols`` below ``base`` are ids; symbol ``base + i`` expands to the pair ``rules[i]``."""

    base: int
    rules: np.ndarray  # (n, 2) uint32
    lengths: np.ndarray  # uint32, ids that each rule expands to
    symbols: np.ndarray  # uint32

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol expands to."""
        sizes = np.ones(len(symbols), np.int64)
        made = symbols >= self.base
        sizes[made] = self.lengths[symbols[made] - self.base]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of a stretch of symbols."""
        used = np.unique(symbols[symbols >= self.base])
        if not len(used):
            return symbols
        phrases = used
        while (made := phrases >= self.base).any():
            width = 1 + made.astype(np.int64)
            first = np.cumsum(width) - width
            pairs = self.rules[phrases[made] - self.base]
            wider = np.empty(int(width.sum()), np.uint32)
            wider[first] = phrases
            wider[first[made]], wider[first[made] + 1] = pairs[:, 0], pairs[:, 1]
            phrases = wider
        # Every symbol is a stretch of one table: first the plain ids, then the phrases of the rules in use.
        table = np.concatenate([np.arange(self.base, dtype=np.uint32), phrases])
        starts = np.arange(self.base + len(self.rules))
        lengths = self.lengths[used - self.base].astype(np.int64)
        starts[used] = self.base + np.cumsum(lengths) - lengths
        sizes = self.symbol_lengths(symbols)
        return table[np.repeat(starts[symbols] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The original ids from ``start`` to ``stop``, decoding only the symbols that cover them."""
        ends = np.cumsum(self.symbol_lengths(self.symbols))
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        before = int(ends[first - 1]) if first else 0
        return self.expand(self.symbols[first : last + 1])[start - before : stop - before]


def _chosen_pairs(pairs: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that occur often enough, sorted, and the rank of each: more frequent ones first.

    Equally frequent pairs are ranked in mixed order, so that chains of
    overlapping pairs break up in many places.
    """
    pairs = np.sort(pairs)
    starts = np.flatnonzero(np.append(len(pairs) > 0, pairs[1:] != pairs[:-1]))
    counts = np.diff(np.append(starts, len(pairs)))
    often = counts >= min_count
    chosen, counts = pairs[starts[often]], counts[often]
    rank = np.empty(len(chosen), np.int64)
    rank[np.lexsort((chosen * np.uint64(0x9E3779B97F4A7C15), -counts))] = np.arange(len(chosen))
    return chosen, rank


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 20-bit hash of each pair."""
    return (left * np.uint32(0x9E3779B1) ^ right) * np.uint32(0x85EBCA6B) >> np.uint32(12)


def _places_in(chosen: np.ndarray, pairs: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Where each pair stands in the sorted ``chosen``, or any place if it is not there.

    Looked up by hash; only pairs whose slot belongs to several chosen ones are searched for.
    """
    taken = _slots((chosen >> np.uint64(32)).astype(np.uint32), chosen.astype(np.uint32))
    table = np.zeros(1 << 20, np.int32)
    table[taken] = np.arange(len(chosen))
    found = table[slots].astype(np.int64)
    shared = np.flatnonzero((np.bincount(taken, minlength=1 << 20) > 1)[slots])
    found[shared] = np.minimum(np.searchsorted(chosen, pairs[shared]), len(chosen) - 1)
    return found


def compress(ids: np.ndarray, last: np.ndarray, min_count: int = 32, rounds: int = 24) -> Grammar:
    """The grammar of ``ids``; ``last`` marks the last id of each document.

    A pair becomes a rule if it is replaced at least ``min_count`` times. A
    pair's count can only fall, so after the first round only places where a
    frequent pair is left or a new symbol stands are looked at again.
    """
    base = int(ids.max(initial=0)) + 1
    symbols, last = ids.astype(np.uint32), last.copy()
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    places = np.flatnonzero(~last[:-1])
    for _ in range(rounds):
        if not len(places):
            break
        left, right = symbols[places], symbols[places + 1]
        # Pairs whose hash is rare are rare themselves; that spares holding and sorting most of them.
        many = len(places) > 1 << 18
        if many:
            slots = _slots(left, right)
            likely = (np.bincount(slots, minlength=1 << 20) >= min_count)[slots]
            places, left, right, slots = places[likely], left[likely], right[likely], slots[likely]
            del likely
        pairs = left.astype(np.uint64) << np.uint64(32) | right
        del left, right
        chosen, ranks = _chosen_pairs(pairs, min_count)
        if not len(chosen):
            break
        which = _places_in(chosen, pairs, slots) if many else np.minimum(np.searchsorted(chosen, pairs), len(chosen) - 1)
        often = chosen[which] == pairs
        places, which = places[often], which[often]
        # Overlapping pairs: the better rank wins; in a run of one pair the places take turns.
        touching = places[1:] == places[:-1] + 1
        fresh = np.append(True, ~touching | (which[1:] != which[:-1]))
        turn = np.arange(len(places)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        order = 2 * ranks[which] + turn % 2
        wins = np.ones(len(places), bool)
        wins[1:] &= ~touching | (order[1:] < order[:-1])
        wins[:-1] &= ~touching | (order[:-1] < order[1:])
        kept = np.bincount(which[wins], minlength=len(chosen)) >= min_count
        wins &= kept[which]
        at = places[wins]
        if not len(at):
            break
        number = np.cumsum(kept) - 1 + base + len(rules)
        added = np.stack([chosen[kept] >> np.uint64(32), chosen[kept] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        known = Grammar(base, rules, lengths, symbols)
        lengths = np.concatenate([lengths, sum(known.symbol_lengths(side) for side in added.T).astype(np.uint32)])
        rules = np.concatenate([rules, added])
        symbols[at] = number[which[wins]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        again = np.zeros(len(symbols), bool)
        again[places] = again[at] = again[np.maximum(at, 1) - 1] = True
        symbols, last, again = symbols[keep], last[keep], again[keep]
        places = np.flatnonzero(again[:-1] & ~last[:-1])
    return Grammar(base, rules, lengths, symbols)
